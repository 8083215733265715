import hashlib

from pyspark.sql import functions as F

from corpusflow.llm.chat import conversation_digests, escaped, format_conversations, read_turns, root_paths, unescaped

# Made-up texts full of chat markers and backslashes.
MARKED = ["", "<s>", "<\\s>", "<\\\\s>x", "[INST] a [/INST]", "<<SYS>><</SYS>>", "<<s>", "<|im_end|>\n<|im_start|>user\nhi", "a\\<|im_end|>", "[\\INST]\\", "$1 \\$2", "é𝒳</s>"]


def test_escaping_is_reversible_and_leaves_no_marker(spark):
    rows = spark.createDataFrame([(t,) for t in MARKED], "text string").select("text", escaped(F.col("text")).alias("e"))
    for r in rows.withColumn("back", unescaped(F.col("e"))).collect():
        assert r["back"] == r["text"]
        assert not any(m in r["e"] for m in ["<s>", "</s>", "[INST]", "[/INST]", "<|im_", "<<SYS>>", "<</SYS>>"])


def test_digests_equal_the_turns(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(MARKED)]
    turns += [(2, 5, "assistant", "late"), (2, 1, "user", None), (2, 1, "user", None), (3, 0, None, "x\n"), (3, None, "system", "s")]
    turns += [(4, i, "assistant" if i % 3 else "user", f"t{i}") for i in range(70)]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 4
    none_first = lambda x: (x is not None, x or "")
    for conv in got:
        rows = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, none_first(t[2]), none_first(t[3])))
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
        loss = "".join(text or "" for _, _, role, text in rows if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(rows), hashlib.sha256(whole.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_best_branch_of_a_tree_is_chosen(spark):
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "bad", 0.0), ("t", 3, 1, "assistant", "good", 5.0), ("t", 4, 3, "user", "more", None), ("t", 5, 99, "user", "orphan", 1.0), ("t", 6, 7, "user", "round", 9.0), ("t", 7, 6, "user", "round", 9.0)]
    tree = spark.createDataFrame(rows, "conv_id string, node int, parent int, role string, text string, score double")
    paths = {}
    for r in root_paths(tree).orderBy(F.desc("distance")).collect():
        paths.setdefault(r["leaf"], []).append(r["node"])
    assert paths == {2: [1, 2], 4: [1, 3, 4], 5: [5]}
    best = format_conversations(tree).withColumn("turns", read_turns(F.col("formatted"))).collect()
    assert [[t["text"] for t in r["turns"]] for r in best] == [["q", "good", "more"]]
    assert [r["leaf"] for r in format_conversations(tree, branches=3).orderBy("branch").collect()] == [4, 5, 2]
    assert format_conversations(tree.limit(0)).count() == 0
