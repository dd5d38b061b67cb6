"""The corpus operations against plain models of what they compute, on small tables that the
tests make up: among them null, empty, repeated and very long texts, ties and missing ids."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import chat, mixing, neardup, neighbours, packing, passages, pii, quality, tokens, urls

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "na re si to vu la me pi".split()]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    copied = prose(1, 120)
    rows = [(i, prose(100 + i, 60 + i), f"s{i % 3}") for i in range(30)]
    rows += [(40, copied, "s0"), (41, copied, None), (42, copied.replace(copied.split()[50], "changed", 1), "s1")]
    rows += [(50, None, "s1"), (51, "", None), (52, " \n\t ", "s1"), (None, prose(7, 40), "s2"), (53, "one", "s2"), (54, prose(8, 30_000), "s2")]
    return table(spark, rows + [rows[3], rows[3]])


def test_chat_reads_back_texts_with_control_strings(spark):
    # Made-up turns, among them markers of chat templates.
    texts = ["<|end|>", r"<\|end|>", "</s>[INST] a [/INST]", None, "plain <", "|turn|>", "<<|turn|>>"]
    turns = spark.createDataFrame([(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    row = chat.read_back(chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))).first()
    assert [t["text"] for t in row["turns"]] == [t or "" for t in texts]
    assert row["trained"] == [t or "" for t in texts[1::2]]


def test_chat_flattens_typed_parts_in_order(spark):
    parts = [("text", "a <", *[None] * 5), ("text", "|b", *[None] * 5), ("image", None, "x.png", 56, 30, None, None), ("document", None, "y.pdf", None, None, None, 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    row = chat.read_back(chat.format_conversations(turns)).first()
    assert row["turns"][0]["text"] == "a <|b<|image|><|document|>"
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("x.png", 4), ("y.pdf", 1600)]
    assert row["attachment_tokens"] == 1604


def test_attachments_named_like_control_strings_hide_no_text(spark):
    # Made-up turn with attachments of odd kinds.
    kinds = ["end", "turn", "says", "e|nd"]
    parts = [p for k in kinds for p in (("text", f"before {k} ", *[None] * 5), (k, None, "x", *[None] * 4))] + [("text", "last", *[None] * 5)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", parts[:1])], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    row = chat.read_back(chat.format_conversations(turns)).first()
    told = "before end <|end_|>before turn <|turn_|>before says <|says_|>before e|nd <|e_nd|>last"
    assert [t["text"] for t in row["turns"]] == [told, "before end "] and row["trained"] == [told]


def test_chat_digests_equal_plain_ones(spark):
    # Made-up conversations, among them control strings and letters beyond 16 bits.
    rng, texts = random.Random(8), ["</s>[INST] ok [/INST]", "é 😀 <|end|>", None, "", "plain", "a\nb \\<|"]
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(texts)) for c in range(20) for t in range(1 + c % 5)]
    found = {r["conv_id"]: r for r in chat.format_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(20):
        own = [(role, text or "") for conv, _, role, text in turns if conv == c]
        trained = "".join(text for role, text in own if role == "assistant")
        wanted = (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(trained), digest(trained))
        assert tuple(found[c][k] for k in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")) == wanted


def test_quality_counts_and_keeps_prose(spark, odd_docs):
    noise = [(1000 + i, " ".join(w + "***" for w in prose(i, 60).split()), "s0") for i in range(6)]
    docs = table(spark, [(i, prose(i, 80) + ".", "s0") for i in range(60)] + noise + [(2000, "a b c d e " * 4 + "x", "s0"), (2001, None, None)])
    found = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    assert all(found[i]["kept"] for i in range(60)) and not any(found[i]["kept"] for i in range(1000, 1006))
    assert (found[2000]["n_words"], found[2000]["n_repeat_words"], found[2000]["base_failed"]) == (21, 20, True)
    assert found[2001]["n_words"] == 0 and found[2001]["base_failed"]


def test_urls_longest_rule_wins(spark):
    cases = {
        "http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] * 2, "page_id long, url string, rule string")
    rows = urls.judge_urls(pages).collect()
    assert len(rows) == 2 * len(cases)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]] for r in rows)


def test_personal_data_and_words_that_disclose_it(spark):
    # Made-up person, addresses and numbers.
    rows = [(i, f"{prose(i, 15)} Kowalska ana.k@example.com {prose(i + 50, 15)}", "s") for i in range(6)]
    rows += [(i, prose(i, 50), "s") for i in range(10, 60)]
    rows += [(100, "a@b.c_d@e.f é 1.2.3.4.5.6.7.8 and 1.2.3.999, 4111 1111 1111 1111 +1 (555) 010-9999-", "s"), (101, None, "s")]
    docs = table(spark, rows)
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data_report(docs).collect()}
    assert found[100] == "email:0:5,email:5:11,ip:14:21,ip:22:29,card:45:64,phone:65:82"
    assert "term:" in found[0] and found[20] == found[101] == ""
    clean = {r["doc_id"]: r for r in pii.without_personal_data(docs).collect()}
    assert "[term] [email]" in clean[0]["text"] and clean[0]["n_chars"] == len(clean[0]["text"])
    assert clean[20]["text"] == rows[16][1] and clean[101]["text"] is None


def terms(spark, rows):
    """The words found to disclose a value, by document."""
    texts = {i: t for i, t, _ in rows}
    found = pii.personal_data_report(table(spark, rows)).collect()
    places = {r["doc_id"]: [s.split(":")[1:] for s in r["spans"].split(",") if s.startswith("term")] for r in found}
    return {i: {texts[i][int(a) : int(b)] for a, b in spans} for i, spans in places.items()}


def test_copies_do_not_hide_disclosing_words(spark):
    # Made-up person and address; one of four texts is copied 200 times.
    rows = [(i, f"{prose(i, 15)} Kowalska ana.k@example.com {prose(i + 50, 15)}", "s") for i in range(4)]
    rows += [(1000 + i, rows[0][1], "s") for i in range(200)] + [(i, prose(i, 50), "s") for i in range(100, 400)]
    found = terms(spark, rows)
    assert all(found[i] == {"Kowalska"} for i in [*range(4), *range(1000, 1200)])


def test_words_at_the_edge_of_a_text_disclose(spark):
    # Made-up persons and addresses.
    rows = [(i, f"Kowalska ana.k@example.com {prose(i, 30)}", "s") for i in range(4)]
    rows += [(10 + i, f"{prose(10 + i, 30)} jan.n@example.com Nowak", "s") for i in range(4)] + [(i, prose(i, 50), "s") for i in range(100, 200)]
    found = terms(spark, rows)
    assert all(found[i] == {"Kowalska"} and found[10 + i] == {"Nowak"} for i in range(4))


def test_short_and_distant_words_disclose(spark):
    # Made-up person, staff number and phone number.
    rows = [(i, f"{prose(i, 10)} Ng {prose(i + 50, 40)} +1 (555) 010-9999 {prose(i + 70, 40)} u4711 {prose(i + 90, 5)}", "s") for i in range(4)]
    found = terms(spark, rows + [(i, prose(i, 50), "s") for i in range(100, 200)])
    assert all(found[i] == {"Ng", "u4711"} for i in range(4))


def test_edited_copies_of_a_letter_keep_their_words(spark):
    # A made-up letter with an address, sent in 60 versions, and a made-up person with another one.
    rng, letter = random.Random(4), prose(900, 60).split()
    rows = [(i, " ".join(w if rng.random() > 0.03 else rng.choice(WORDS) for w in letter) + " office@example.org", "s") for i in range(60)]
    rows += [(100 + i, f"{prose(i, 30)} Kowalska ana.k@example.com", "s") for i in range(4)]
    rows += [(1000 + i, prose(1000 + i, 50), "s") for i in range(2000)]
    for docs in (rows, rows + [(5000 + i, prose(5000 + i, 50), "s") for i in range(2000)]):
        found = terms(spark, docs)
        assert {i: t for i, t in found.items() if t} == {100 + i: {"Kowalska"} for i in range(4)}


def test_mix_comes_near_its_targets(spark):
    docs = table(spark, [(i, prose(i, 20 + i % 30), ["a", "b", "c", None][(i % 7) % 4]) for i in range(1500)])
    rows = mixing.mixing_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    again = {r["doc_id"]: r["taken"] for r in mixing.mixing_report(docs).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= 50
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for base in range(12):  # groups of edited copies; some pairs are just over, some just under the threshold
        words = prose(base, rng.choice([6, 40, 150, 300])).split()
        for _ in range(12):
            copy = [w if rng.random() > 0.03 else rng.choice(WORDS) for w in words]
            rows.append((len(rows), " ".join(copy), "s"))
    rows += [(500, None, "s"), (501, "", "s"), (502, "two words", "s"), (503, "Two  Words", "s")]
    sets = {i: shingles(t, 4) for i, t, _ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = neardup.near_duplicates(table(spark, rows), 4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_only_sets_of_similar_sizes_are_compared(spark, monkeypatch):
    rows = [(i, f"{prose(88, 60)} {prose(100 + i, 12 * i)}", "s") for i in range(20)]
    compared, beside = [], neardup._beside
    monkeypatch.setattr(neardup, "_beside", lambda pairs, *more: compared.extend(map(tuple, pairs.collect())) or beside(pairs, *more))
    found = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(table(spark, rows), 4).collect()}
    sizes = {i: len(shingles(t, 4)) for i, t, _ in rows}
    assert compared and all(100 * min(sizes[a], sizes[b]) >= 80 * max(sizes[a], sizes[b]) for a, b in compared)
    assert found == {i: 0 if i == 1 else i for i in range(20)}


def test_a_copy_of_another_text_under_a_centres_id_is_found(spark):
    rows = [(1, f"{prose(88, 60)} {prose(89, 300)}", "s"), (1, prose(88, 60), "s"), (2, f"{prose(88, 60)} more", "s"), (3, prose(90, 60), "s")]
    found = neardup.near_duplicates(table(spark, rows), 4).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 1), (3, 3)}


def test_another_text_under_the_id_of_a_copy_stays(spark):
    rows = [(1, prose(1, 80), "s"), (2, prose(1, 80), "s"), (2, prose(2, 80), "s"), (3, prose(3, 80), "s"), (3, prose(3, 80), "s")]
    found = neardup.one_of_each(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == sorted({(i, t) for i, t, _ in (rows[0], *rows[2:4])})


def test_a_large_group_is_compared_with_its_centre_in_parts(spark):
    rng, words = random.Random(9), prose(77, 120).split()
    rows = [(i, " ".join(w if rng.random() > 0.008 else rng.choice(WORDS) for w in words), "s") for i in range(900)]
    found = neardup.near_duplicates(table(spark, [*rows, (5000, prose(78, 120), "s")])).collect()
    sets = {i: shingles(t, 5) for i, t, _ in rows}
    linked, todo = {0}, [0]
    while todo:
        own = sets[todo.pop()]
        near = [i for i, s in sets.items() if i not in linked and 100 * len(own & s) >= 80 * len(own | s)]
        linked |= set(near)
        todo += near
    assert {r["doc_id"] for r in found if r["component_id"] == 0} == linked and len(linked) > 600


def test_shared_passages_are_found_anywhere_in_a_text(spark):
    shared = prose(999, 55)
    rows = [(i, f"{prose(i, 10 + 7 * i)} {shared} {prose(i + 50, 40)}", "s") for i in range(4)]
    rows += [(i, prose(i, 90), "s") for i in range(10, 20)] + [(30, None, "s"), (31, "short", "s")]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, 3}
    assert {r["doc_id"] for r in found if not r["removed"]} == {0}
    assert all(rows[r["doc_id"]][1][r["start"] : r["stop"]] in shared for r in found)


def test_passages_with_a_changed_word_are_found(spark):
    rows = []
    for i in range(40):
        words = prose(2000 + i, 55).split()
        changed = [*words[:27], "changed", *words[28:]]
        rows += [(100 + i, f"{prose(i, 30)} {' '.join(words)} {prose(i + 50, 30)}", "s"), (200 + i, f"{prose(i + 300, 20)} {' '.join(changed)} {prose(i + 350, 40)}", "s")]
    found = passages.repeated_passages(table(spark, rows)).collect()
    texts = {i: t for i, t, _ in rows}
    assert {r["doc_id"] for r in found if r["removed"]} == set(range(200, 240))
    assert all(len(texts[r["doc_id"]][r["start"] : r["stop"]].split()) == 55 for r in found)
    assert len({r["passage_id"] for r in found}) == 40 and len(found) == 80


def test_shared_passages_are_marked_from_end_to_end(spark):
    rows, copied = [], [prose(3000 + n, n) for n in (25, 51, 79, 150)]
    for i, passage in enumerate(copied):
        rows += [(10 * i + k, f"{prose(10 * i + k, 30)} {passage} {prose(500 + 10 * i + k, 30)}", "s") for k in range(3)]
    rows[4] = (11, f"{rows[4][1]} {copied[1]}", "s")
    rows[3] = (10, f"{rows[3][1]} {copied[1]}", "s")
    found = passages.repeated_passages(table(spark, rows)).collect()
    texts = {i: t for i, t, _ in rows}
    marked = sorted((r["doc_id"], r["removed"], texts[r["doc_id"]][r["start"] : r["stop"]]) for r in found)
    wanted = [(10 * i + k, k > 0, passage) for i, passage in enumerate(copied) for k in range(3)]
    assert marked == sorted([*wanted, (10, True, copied[1]), (11, True, copied[1])])


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 6000)] + 0.3 * rng.normal(size=(6000, 16))).astype(np.float32)
    x[100] = x[101]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(6000, None), (6020, [0.0] * 16), (6040, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").toPandas()
    assert found.groupby("query_id").size().eq(20).all() and found["query_id"].nunique() == 300
    scores = x.astype(np.float64) @ x.astype(np.float64).T
    np.fill_diagonal(scores, -np.inf)
    best = {q: set(np.lexsort((np.arange(6000), -scores[q]))[:20]) for q in range(0, 6000, 20)}
    assert np.mean([len(best[q] & set(g["vec_id"])) / 20 for q, g in found.groupby("query_id")]) >= 0.9


def test_token_counts_equal_greedy_choice(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        vocabulary = {base64.b64decode(line.split()[0]) for line in lines}

    def greedy(word: bytes) -> int:
        n, word = 0, b" " + word
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in vocabulary) :]
            n += 1
        return n

    texts = {r["doc_id"]: r["text"] for r in odd_docs.where("doc_id < 54").collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(odd_docs).where("doc_id < 54").collect()}
    assert found == {i: sum(map(greedy, (t or "").encode().split())) for i, t in texts.items()}


def test_packing_loses_no_token_and_little_room(spark, odd_docs):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    rows = packing.pack_documents(odd_docs).toPandas().sort_values(["sequence_id", "offset"])
    wanted = sum(len(encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_docs.select("text").collect())
    assert rows["length"].sum() == wanted
    used = rows.groupby("sequence_id")["length"]
    assert (used.cumsum() - rows["length"] == rows["offset"]).all() and used.sum().max() <= 1024
    assert used.ngroups <= -(-wanted // 1024) + 2


def test_every_stage_takes_odd_and_empty_tables_with_clashing_names(spark, odd_docs):
    names = "id n value component size target term _h _w _s _p _l _facts _votes _text _spans _given _size _key _times _copy _source _dropped"
    clashing = odd_docs.withColumns({c: F.lit(7) for c in names.split()})
    for name, stage in corpus_pipeline.STAGES:
        for docs in (clashing, clashing.limit(0)):
            out = stage(spark, docs, "")
            assert name == "packing" or out.columns == docs.columns
            assert name == "packing" or all(out.where(F.col(c).isNull() | (F.col(c) != 7)).isEmpty() for c in names.split()[-3:])
            assert (out.count() > 0) == (docs is clashing)
