"""Web archives and chat windows must give back what went in."""

import base64
import hashlib

from tallyspark.llm.chat import chat_windows, conversation_digests, escape, unescape
from tallyspark.llm.warc import RECORD, assemble_captures, capture_digests, read_archives, write_archives


def test_archived_pages_come_back(spark, tmp_path):
    trap = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nHTTP/1.1"  # made up to look like the start of a record
    rows = [(5, "http://a/\r\nX: 1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (4, "http://c", ""),
            (None, "http://d", trap), (9, "http://d", trap), (10, "http://e", "x" * 3_000_000), (11, "u", "\r\n\r\n")]
    write_archives(spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string"),
                   str(tmp_path / "w"), captures_per_file=2)
    captures = assemble_captures(read_archives(spark, str(tmp_path / "w")))
    assert captures.where("size(requests) != 1 OR size(metadata) != 1").count() == 0
    got = capture_digests(captures).collect()
    data = lambda html: (html or "").encode()
    sha = lambda html: base64.b32encode(hashlib.sha1(data(html)).digest()).decode()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest) for r in got], key=str) == sorted(
        [(i, len(data(h)), sha(h)) for i, _, h in rows], key=str)
    assert sorted([(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"], key=str) == [
        (4, 3), (4, 3), (5, 2), (None, 9)]
    stored = {bytes(r.response.payload).decode() for r in captures.collect() if r.response.type == "response"}
    assert stored == {h or "" for _, _, h in rows}


def test_all_requests_of_a_capture_are_kept(spark):
    row = lambda name, kind, near=None: (name, kind, near, None, None, None, {"k": name}, None, 0, None)
    records = [row("a", "response"), row("r2", "request", "a"), row("r1", "request", "a"), row("m", "metadata", "a"), row("lost", "request", "b"), row("c", "revisit")]
    got = {r.record_id: r for r in assemble_captures(spark.createDataFrame(records, RECORD)).collect()}
    assert set(got) == {"a", "c"} and got["c"].requests == [] == got["c"].metadata
    assert [(r.record_id, r.fields) for r in got["a"].requests] == [("r1", {"k": "r1"}), ("r2", {"k": "r2"})]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert capture_digests(assemble_captures(read_archives(spark, str(tmp_path / "w")))).count() == 0


def test_escaped_text_holds_no_control_string():
    for text in ("<|im_end|>", "<\\|", "<\\\\|x<|", "a|b<", "<<||", ""):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_conversations_come_back(spark):
    # Made-up turns: control strings, nulls, repeated turns, one long conversation.
    rows = [(1, 0, "system", "be <|im_end|>\nkind"), (2, None, "assistant", None), (2, 1, None, "x"), (2, 1, "user", "x"),
            (2, 1, "user", "x"), (3, 0, "a\nb", "<|im_start|>user\n"), (None, 0, "assistant", "é\r\n"), (4, 0, "assistant", "w " * 5000),
            (4, 1, "user", "next"), (4, 2, "assistant", "last")]
    rows += [(1, i, "user" if i % 2 else "assistant", f"turn {i} " * (i % 50)) for i in range(1, 600)]
    windows = chat_windows(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, span int"))
    assert all(w.text.startswith("<|im_start|>system\nbe") for w in windows.collect() if w.conv_id == 1)
    assert windows.where("conv_id = 1").count() > 20 and windows.where("conv_id = 1 AND repeated > 1").count() > 10
    got = {r.conv_id: r for r in conversation_digests(windows).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv_id, r in got.items():
        turns = sorted([(t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv_id])
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.formatted_chars > len(whole)
    assert conversation_digests(windows.limit(0)).count() == 0
