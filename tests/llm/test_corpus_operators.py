"""Each corpus operator against a plain version of what it computes, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import itertools
import json
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import (decontaminate, fingerprints, jaccard_join, merge_dropout, personal_data, quality, secrets, simple8b,
                         token_counts, token_ids, toxicity)
from adpulse.llm.components import connected_components
from adpulse.llm.key_filter import key_bits, may_match

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: near copies, exact copies, repeated rows and ids, nulls, and texts without or with few words."""
    base = words(1, 200)
    near, far = [*base[:195], *words(2, 5)], [*base[:120], *words(3, 80)]
    chain = [*near[:150], *words(4, 8), *near[158:]]
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, " ".join(base).upper()), (5, None), (6, ""),
             (7, " \n "), (8, "two words"), (9, "Two  Words"), (10, " ".join(words(5, 3000))), (10, "another text for the same id"),
             (None, "a row without an id"), (None, None), (11, "don't \U0001F600 stop, it's <|endoftext|> 12 　x  \n\n"),
             (12, " ".join(chain)), (1, " ".join(base)), (13, "▁ a▁b"), (14, "x" * 3000)]
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in texts], COLUMNS).repartition(3)


def test_near_duplicates_match_brute_force(spark, docs):
    rows = docs.select("doc_id", "text").collect()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = sorted(((r["doc_id"], len(s), min((x["doc_id"] for x, h in zip(rows, group) if h == g and x["doc_id"] is not None),
                                                 default=None)) for r, s, g in zip(rows, sets, group)), key=str)
    got = jaccard_join.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == expected
    kept = [r["doc_id"] for r in jaccard_join.keep_one_per_group(docs).collect()]
    assert kept.count(1) == 1 and not {2, 4, 9, 12} & set(kept) and {3, 5, 6, 7, 8} <= set(kept)


def test_filters_return_other_columns_unchanged(spark):
    base = words(1, 60)
    rows = [(k, " ".join(t), f"own {k}", f"own {k}", f"own {k}", k) for k, t in enumerate([base, base, words(2, 60)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, bad_id string, bad_key string, n_words int")
    assert sorted(map(tuple, jaccard_join.keep_one_per_group(docs).collect())) == [rows[0], rows[2]]
    items = spark.createDataFrame([("x", " ".join(base[:20]))], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.remove_contaminated(docs, items).collect()] == [rows[2]]


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 91), (91, 90)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {k: 0 for k in range(61)} | {90: 90, 91: 90}
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_key_filter_grows_with_the_keys(spark):
    keys = spark.range(600_000).select((F.col("id") % 2 == 0).alias("held"), F.xxhash64("id").alias("key")).toArrow()
    held, key = keys["held"].to_numpy(), keys["key"].to_numpy()
    test = may_match(key_bits(spark.range(0, 600_000, 2).select(F.xxhash64("id").alias("key")), "key"))
    assert test(key[held]).all() and test(key[~held]).mean() < 0.13
    assert not may_match(key_bits(spark.range(0), "id"))(key).any()


@pytest.mark.parametrize("top", [2, 1000, 1 << 40, (1 << 64) - 1])
def test_simple8b_round_trip(top):
    draw = np.random.default_rng(1)
    lengths = np.append(draw.integers(0, 400, 50), [0, 1])
    values = draw.integers(0, top, lengths.sum(), dtype=np.uint64)
    coded, block_words, _ = simple8b.encode(values, lengths)
    assert (simple8b.decode(coded, block_words, lengths) == values).all()


def test_token_files_and_counts_match_the_library(spark, docs, scratch_dir):
    from tokenizers import Tokenizer
    path = token_ids.vocabulary_path()
    library = Tokenizer.from_file(path)
    rows = docs.select("doc_id", "text").collect()
    sizes = sorted(((r["doc_id"], len(library.encode(r["text"] or "", add_special_tokens=False).ids)) for r in rows), key=str)
    counted = token_counts.count_tokens(docs, path).collect()
    assert sorted(((r["doc_id"], r["n_tokens"]) for r in counted), key=str) == sizes
    token_ids.write_token_files(docs, f"{scratch_dir}/ids", path)
    files = token_ids.describe_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    assert sorted(((r["doc_id"], r["n_tokens"] - 1) for r in files), key=str) == sizes
    assert [r["start"] for r in files] == [0, *itertools.accumulate(r["n_tokens"] for r in files)][:-1]
    assert [r["doc_id"] for r in files if r["doc_id"]] == sorted(r["doc_id"] for r in files if r["doc_id"])


def test_merge_dropout_is_lossless_and_seeded(docs):
    import sentencepiece
    path = merge_dropout.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = merge_dropout.encode_texts(docs.where("doc_id != 13"), path, dropout=0.0).collect()
    texts = {(r["doc_id"], len(r["text"] or "")): r["text"] or "" for r in docs.collect()}
    assert {tuple(r["ids"]) for r in plain} == {tuple(library.encode(t)) for (i, _), t in texts.items() if i not in (13, None)}
    first, again, other = (merge_dropout.encode_texts(docs, path, 0.3, seed).cache() for seed in (1, 1, 2))
    assert first.where("not lossless").count() == 0
    assert first.exceptAll(again).count() == 0 and first.exceptAll(other).count() > 0
    back = merge_dropout.decode_texts(first, path)
    assert back.exceptAll(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).count() == 0


def test_merge_dropout_draws_for_every_occurrence(spark):
    import sentencepiece
    path = merge_dropout.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    text = " ".join(["international"] * 500)
    rows = merge_dropout.encode_texts(spark.createDataFrame([(1, text), (2, "x"), (3, text)], "doc_id long, text string"), path, 0.3).collect()
    ids = {r["doc_id"]: r["ids"] for r in rows}
    ways = {tuple(word.split()) for word in " ".join(library.id_to_piece(ids[1])).split("▁")[1:]}
    assert len(ways) > 10 and ids[1] == ids[3] and all(r["lossless"] for r in rows)


def test_benchmark_spans_match_brute_force(spark):
    item, short = words(7, 30), words(8, 4)
    texts = [(1, " ".join(words(9, 20) + item[5:18] + words(10, 300))), (2, ", ".join(item[3:15])), (3, " ".join(item).upper()),
             (4, "x " + " ".join(short)), (5, None), (6, ""), (7, " ".join(item[:14] + item[:14])), (3, " ".join(item).upper())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (2, " ".join(short)), (3, None), (4, ""), (10, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_overlap(docs, benchmark).collect()}
    assert got == {1: (333, 13, ["10"]), 2: (12, 0, []), 3: (30, 30, ["10"]), 4: (5, 4, ["2"]), 5: (0, 0, []), 6: (0, 0, []), 7: (28, 28, ["10"])}
    kept = sorted(r["doc_id"] for r in decontaminate.remove_contaminated(docs, benchmark).collect())
    assert kept == [1, 2, 5, 6]
    assert decontaminate.benchmark_overlap(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_secrets_are_confirmed_by_structure(spark):
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    # Credentials made up for this test.
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'someone'})}.c2lnbmF0dXJl"
    number = lambda n: b"\x02" + bytes([n]) + b"\x01" * n
    body = number(1) + number(60) + number(3)
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    text = f'é Password: "abcdef1" {token} and {key} AKIA{"A1" * 9} {"0f" * 13}'
    assert [k for _, k, _ in secrets.find_secrets(text)] == ["assign", "signed_token", "key", "access", "hex"]
    assert secrets.find_secrets(f"{part({'a': 1})}.{part([1])}.x {'M' + 'A' * 60} token=abc") == []
    docs = spark.createDataFrame([(1, text, 0), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars long")
    masked = {r["doc_id"]: r for r in secrets.mask_secrets(docs).collect()}
    assert masked[1]["text"].count(secrets.MASK) == 5 and masked[1]["n_chars"] == len(masked[1]["text"])
    assert masked[2]["text"] is None and masked[3]["text"] == "clean"


def test_keys_are_found_in_any_layout():
    # Keys made up for this test: the right structure around meaningless bytes.
    draw = random.Random(4)
    number = lambda n: b"\x02\x81" + bytes([n]) + draw.randbytes(n)
    body = b"\x02\x01\x00" + number(200) + number(130)
    der = b"\x30\x82" + len(body).to_bytes(2) + body
    string = lambda x: len(x).to_bytes(4) + x
    ssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(draw.randbytes(51)) + string(draw.randbytes(136))
    for key in (der, ssh):
        flat = base64.b64encode(key).decode()
        lines = [flat[k:k + 64] for k in range(0, len(flat), 64)]
        pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
        bare = "\n".join(lines).rstrip("=")
        for text in (f"private_key={flat}", pem, pem.replace("\n", "\r\n"), json.dumps({"k": pem}), json.dumps({"k": pem}).replace("/", "\\/"),
                     "key: |\n" + re.sub("^", "    ", pem, flags=re.M), f"{bare}\nwords that follow", f"{bare} and more", pem.replace("\n", " ")):
            (start, kind, end), = (s for s in secrets.find_secrets(text) if s[1] == "key")
            found = re.sub(r"\\n|[\s\\]", "", text[start:end])
            assert found.rstrip("=") == flat.rstrip("="), text
        broken = flat[:40] + flat[44:]
        assert secrets.find_secrets(broken) == []
    assert [k for _, k, _ in secrets.find_secrets(f"({der.hex().upper()})")] == ["key"]


def test_repeated_key_beginnings_take_linear_time():
    # Beginnings of keys made up for this test: nothing follows, more is declared than follows, or nearly all of it is.
    ssh = base64.b64encode(b"openssh-key-v1\0" + b"\0\0\0\4none" * 2 + b"\0\0\0\0\0\0\0\1\0\1\0\0").decode()
    for start in ("b3BlbnNzaC1rZXktdjEA", ssh, base64.b64encode(b"\x30\x84\0\1\0\0\x02\x01\x00\x07\x01\x01").decode()):
        took = []
        for copies in (3_000, 12_000):
            text = f"{start}\n" * copies
            began = time.process_time()
            assert "key" not in [kind for _, kind, _ in secrets.find_secrets(text)]
            took.append(time.process_time() - began)
        assert took[1] < 8 * took[0] + 0.2


def test_personal_data_spans(spark):
    # Addresses and numbers made up for this test.
    text = "é a.b@x.example.org 10.0.0.255 10.0.0.256, 4111-1111 1111 1111 or +1 (555) 010-9999; call my phone 555 010 1234 now"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 4000), (4, "@" * 50 + "a@b.c_d@e.f")], "doc_id long, text string")
    found = {r["doc_id"]: [(text[s["start"]:s["end"]] if r["doc_id"] == 1 else s["start"], personal_data.KINDS[s["kind"]]) for s in r["spans"]]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found[1][:4] == [("a.b@x.example.org", "email"), ("10.0.0.255", "ip"), ("4111-1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    assert found[1][4:] in ([], [("555 010 1234", "number")]) and found[2] == [] and found[3] == []
    assert found[4] == [(50, "email"), (55, "email")]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_fingerprints(spark, docs):
    kept = docs.withColumn("kept", fingerprints.sketch(F.col("text"))).where("doc_id in (1, 2, 3, 10)").dropDuplicates(["text"])
    by_id = {r["doc_id"]: r["kept"] for r in kept.where("length(text) > 100").collect()}
    frame = spark.createDataFrame([(by_id[1], by_id[2], by_id[3], by_id[10])], "a array<long>, b array<long>, c array<long>, d array<long>")
    same, near, far, none = frame.select(*[fingerprints.likeness(F.col("a"), F.col(c)) for c in "abcd"]).first()
    assert same == 1 and near > far > none == 0
    rows = fingerprints.with_next_document(docs).collect()
    order = sorted(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key")).collect(),
                   key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["key"]))
    expected = [(a["doc_id"], a["text"], b["text"]) for a, b in zip(order, order[1:] + order[:1])]
    assert sorted(((r["doc_id"], r["text"], r["next_text"]) for r in rows), key=str) == sorted(expected, key=str)


def test_classifiers_on_held_out_rows(spark):
    """Made-up texts: half of them shout and repeat themselves, and half hold an insult."""
    def text(k: int) -> str:
        own = words(1000 + k, 80)
        own = [f"{w.upper()}!!" for w in own[:8]] * 10 if k % 4 > 1 else own
        return " ".join([*own[:40], "dunderhead" if k % 2 else "neighbour", *own[40:]])
    docs = spark.createDataFrame([(k, text(k)) for k in range(400)] + [(400, None), (401, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 < 2), k % 2) for k in range(400)], "doc_id long, quality int, toxic int")
    good = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([(good[k] >= 0.3) == (k % 4 < 2) for k in range(400)]) > 0.97
    rude = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_on_corpus(docs, labels)).collect()}
    assert np.mean([(rude[k] >= 0.3) == (k % 2 == 1) for k in range(400)]) > 0.95
    assert all(0 <= s <= 1 for s in [*good.values(), *rude.values()]) and rude[400] < 0.3
    assert toxicity.remove_toxic(docs, labels.limit(0)).count() == 403
    assert quality.score_quality(docs, labels.limit(0)).count() == 403


def test_classifiers_learn_from_whole_texts(spark):
    """Made-up long texts that differ only near their end: some shout there, and some hold an insult."""
    def text(k: int) -> str:
        own = random.Random(k).choices(common, k=280)
        end = [f"{w.upper()}!!" for w in own[:8]] * 8 if k % 4 > 1 else own[:64]
        return " ".join([*own, *end, "dunderhead" if k % 2 else "neighbour", *own[:5]])
    common = [w * 10 for w in words(20, 100)]
    docs = spark.createDataFrame([(k, text(k)) for k in range(160)], "doc_id long, text string")
    assert min(text(k).index("dunderhead" if k % 2 else "neighbour") for k in range(160)) > 10_000
    labels = spark.createDataFrame([(k, int(k % 4 < 2), k % 2) for k in range(160)], "doc_id long, quality int, toxic int")
    good = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([(good[k] >= 0.3) == (k % 4 < 2) for k in range(160)]) > 0.95
    rude = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_on_corpus(docs, labels)).collect()}
    assert np.mean([(rude[k] >= 0.3) == (k % 2 == 1) for k in range(160)]) > 0.95


def test_passages_lie_whole_in_a_window():
    first, size, _ = toxicity.windows(np.array([0, 100, 107]))
    for start in range(100 - 12):
        assert any(a <= start and start + 12 <= a + n for a, n in zip(first, size))
