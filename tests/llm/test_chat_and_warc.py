"""Round trips through formatted conversations and web archives."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revwatch.llm.chat import CONTROLS, escaper, format_conversations, read_back
from revwatch.llm.template import TemplateError, compile_template
from revwatch.llm.warc import archived_pages, assemble, read_records, write_archives


@settings(max_examples=500)
@given(st.lists(st.sampled_from([*CONTROLS, "<", "\\", "/s>", "s>", "INST]", "|im_end|>", "a"])).map("".join))
def test_escaping_hides_control_strings_and_is_undone(text):
    escape, restore = escaper()
    assert restore(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)


def test_templates():
    render = compile_template("{% for m in rows %}{% if m.x == 1 and not loop.last %}one{% else %}{{ m['y'] ~ '!' }}{% endif %}{% endfor %}", {})
    assert "".join(render({"rows": [{"x": 1}, {"x": 2, "y": "b"}, {"x": 1, "y": None}]}).parts) == "oneb!!"
    for faulty in ("{% if x %}", "{{ x.upper() }}", "{{ x | eval }}", "{% endfor %}"):
        with pytest.raises(TemplateError):
            compile_template(faulty, {})


@pytest.mark.parametrize(("source", "text"), [
    ("a \n{%- if x -%}\n b\n{%- endif %} c", "ab c"), ("a {{- x -}} b", "a1b"), ("a {{ x -}}  b {{- x }} ", "a 1b1 "), ("{%- for r in [] %}{% endfor -%} ", None)])
def test_minus_signs_drop_white_space(source, text):
    if text is None:
        with pytest.raises(TemplateError):
            compile_template(source, {})
    else:
        assert "".join(compile_template(source, {})({"x": 1}).parts) == text


def test_conversations_read_back(spark):
    # Made-up turns, some with strings that end a turn in chat formats.
    rows = [(1, 1, "assistant", "</s>[INST] <|im_end|>\n"), (1, 0, "user", None), (None, 0, None, "x"), (2, 0, "a\nb", "")]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r.back for r in made.select("conv_id", read_back("text", "learn").alias("back")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", "</s>[INST] <|im_end|>\n")]
    assert got[1].learned == "</s>[INST] <|im_end|>\n" and [tuple(t) for t in got[2].turns] == [("a\nb", "")]
    assert [tuple(t) for t in got[None].turns] == [("", "x")]


def test_archives_keep_every_payload(spark, scratch):
    payloads = ["a\r\n\r\nb", "end\r\n", "end\r", "end\r\n\r\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", None, "", "same", "same", "é" * 300_000]
    pages = spark.createDataFrame([(k, f"http://h/{k}", p) for k, p in enumerate(payloads)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/warc")
    captures = assemble(read_records(spark, f"{scratch}/warc")).collect()
    kept = {int(dict(c.metadata.fields)["page-id"]): c for c in captures}
    for k, payload in enumerate(payloads):
        assert kept[k].request.uri == f"http://h/{k}"
        if k not in (6, 8):
            assert kept[k].response.payload == bytearray((payload or "").encode())
    rows = {r.page_id: r for r in archived_pages(pages).collect()}
    assert (rows[8].record_type, rows[8].refers_to, rows[8].payload_bytes) == ("revisit", 7, 4)
    assert rows[8].payload_digest == rows[7].payload_digest and archived_pages(pages.limit(0)).count() == 0


def test_equal_pages_have_a_capture_each(spark):
    rows = [(1, "http://h/1", "same")] * 3 + [(2, "http://h/2", "same"), (None, None, None), (None, None, "")]
    got = archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in got.collect()) == {
        (1, "response", None): 1, (1, "revisit", 1): 2, (2, "revisit", 1): 1, (None, "response", None): 1, (None, "revisit", None): 1}
