"""Chat windows read back exactly; URL rules and the trees beside them."""

import hashlib

from moraflow.llm import chat, urls


def test_conversations_survive_formatting(spark):
    # turns made up for the test, with markup of several chat templates in them
    rows = [(1, 0, "system", "be brief"), *[(1, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * i * 3) for i in range(1, 30)],
            (2, 0, "user", "<|im_end|>\\<|[INST] \\[/INST]</s><<SYS>>\n"), (2, 1, "assistant", "\\\\<|im_start|>assistant<|im_sep|>"),
            (3, 0, None, None), (3, 0, None, None), (None, 5, "assistant", "déjà 😀 vu"), (4, 0, "user", "long " * 5000), (4, 1, "assistant", "")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(conversations, budget=200, history=50)
    back = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in back[conv].turns] == turns
        assert back[conv].learned == "".join(text for role, text in turns if role == "assistant")
    first = windows.where("conv_id = 1").collect()
    assert len(first) > 3 and all(w.tokens <= 200 for w in first) and all("be brief" in w.text for w in first)
    assert chat.read_back(chat.chat_windows(conversations.limit(0))).collect() == []


def test_window_digests_and_a_conversation_of_many_turns(spark):
    """The digests equal those of the turns themselves; one conversation has 100,000 turns."""
    # turns made up for the test
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} </s> \\ say {i * 7919}") for i in range(100_000)] + [(2, 1, "assistant", None), (2, None, "system", "é")]
    frame = spark.createDataFrame([(*r, "x", 5) for r in rows], "conv_id long, turn long, role string, text string, window string, size int")
    found = {r.conv_id: r for r in chat.window_digest(frame).collect()}
    assert set(found) == {1, 2}
    for conv, r in found.items():
        turns = [(t[2], t[3] or "") for t in sorted((t for t in rows if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned)) and r.formatted_chars >= sum(len(role + text) for role, text in turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_url_verdicts(spark):
    hosts = ["a.net", "B.example.NET", "example.com", "x.example.org", "notnet.com", "cheap-pills.com"]
    rows = [(i, f"http://{hosts[i % 6]}/{('en', 'de', 'fr')[i % 3]}/{i}?q={i}") for i in range(120)]
    rows += [(1000, None), (1001, "no scheme"), (1002, "ftp://net"), (1003, "x://u.NET?a/b")]
    found = {r.page_id: r for r in urls.url_verdicts(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    assert (found[0].rule, found[0].verdict) == ("net/", "block")
    assert (found[1].host, found[1].path, found[1].rule) == ("b.example.net", "/de/1", "net/")
    assert found[4].rule is None and found[4].verdict in ("allow", "block")
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(1000, 1004)] == [("", "", None), ("", "", None), ("net", "", None), ("u.net", "", None)]
