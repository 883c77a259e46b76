"""Corpus operators against brute force, the tokenizer library and held-out labels.

All texts, credentials and addresses are made up for these tests.
"""

import hashlib
import os
import random
import struct
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (bpe, decontamination, language_id, secrets, shard_tree, simhash, token_counts, toxicity, url_filter,
                        vectors)
from quarry.llm.rows import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "Wort " * 30_000 + "x" * 70_000
ODD = [None, "", " ", "\n \t", "a", "<|endoftext|>", "It's 3<|endoftext|><|startoftext|> km!", "ΑΣ Σας café　x\x1cy", "  two  blanks \n\n x",
       "中文字 🙂🙂", LONG]


def documents(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, count=120, letters="etaoinshrdlu"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(count))


def clashing(df):
    """The same rows with further columns named like results or intermediate ones."""
    return df.select("*", *(F.lit(1).alias(c) for c in ("score", "shard", "spans", "n_tokens", "component_id", "hash", "features", "label")))


OPERATORS = {
    "secrets": secrets.find_secrets, "tokens": token_counts.count_tokens, "codes": bpe.round_trip_digests,
    "groups": simhash.near_duplicates, "languages": language_id.identify_languages, "shards": shard_tree.deal_into_shards,
    "urls": lambda d: url_filter.judge_urls(d, key="doc_id", url="text"),
    "toxicity": lambda d: toxicity.score_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_extra_columns_and_empty_tables(spark, name):
    docs = documents(spark, ODD)
    docs = clashing(docs.unionByName(docs.filter("doc_id < 3")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert OPERATORS[name](docs).count() == len(ODD) + 4
    assert OPERATORS[name](docs.filter("false")).count() == 0


def test_tokens_and_codes_equal_the_library(spark):
    draw = random.Random(5)
    texts = ODD + ["".join(chr(draw.choice([draw.randint(1, 0x2FFF), draw.randint(0x1F300, 0x1F6FF), 32])) for _ in range(30)) for _ in range(200)]
    docs = documents(spark, texts)
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    codes = {r.doc_id: r for r in bpe.round_trip_digests(docs).collect()}
    plain, words = (Tokenizer.from_file(tokenizer_path(f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    for i, text in enumerate(t or "" for t in texts):
        n = len(plain.encode(text, add_special_tokens=False).ids)
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len(text.encode()), n, n > 1024)
        ids = words.encode(text, add_special_tokens=False).ids
        assert codes[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert codes[i].decoded_sha256 == hashlib.sha256(words.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_chunk_maps_compose_in_any_cut():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    text = "One  two\n three's 44 " + prose(1, 40) + "x" * 50
    assert len({token_counts.TokenCounter(vocabulary, chunk).count(text) for chunk in (1, 3, 17, 1000)}) == 1


def test_secrets_by_pattern_and_by_grammar(spark):
    draw = random.Random(2)
    key = lambda: "AKIA" + "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=16))
    texts = [f"{prose(i, 9)} {key()} end" for i in range(60)]
    texts += ["api_key = 'abc.def1' and token=abc, Secret: xyz123", "ASIA" + key()[4:] + " here", "", None]
    found = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[60].spans == "assign:0:19,assign:36:50" and found[60].n_assign == 2
    assert found[60].base_sha256 == hashlib.sha256(found[60].spans.encode()).hexdigest()
    assert found[61].spans == "learned:0:20" and found[61].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(found[i].n_access == 1 and found[i].n_learned == 0 for i in range(60))
    redacted = {r.doc_id: r for r in secrets.redact_secrets(documents(spark, texts)).collect()}
    assert redacted[60].text == "api_key = '[secret]' and token=abc, Secret: [secret]"
    assert redacted[61].text == "[secret] here" and redacted[61].n_chars == 13 and redacted[63].text is None


def test_unknown_credentials_are_found_however_many_there_are(spark):
    # All keys are random strings made up for this test.
    draw = random.Random(4)
    upper, mixed = "ABCDEFGHJKLMNPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = lambda start, letters, n: start + "".join(draw.choices(letters, k=n - 1)) + draw.choice("234567")
    texts = [f"see {key('AKIA', upper, 16)} and token={key('ghp_', mixed, 36)} there" for _ in range(200)]
    texts += [f"see {key('ASIA', upper, 16)} there" for _ in range(400)] + [f"see {key('ghp_', mixed, 36)} there" for _ in range(400)]
    names = ["see /chapter-12/section-3/page-7 there", "see holiday-pictures-2024-05 there"]
    texts += names + [f"see page-{i}-of-{i + 3} and /photos/{i} or internationalisation{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(100)]
    found = {r.doc_id: r.n_learned for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert sum(found[i] for i in range(200, 600)) >= 0.95 * 400 and sum(found[i] for i in range(600, 1000)) >= 0.95 * 400
    assert not any(found[i] for i in range(1000, len(texts)))


def test_a_document_has_the_same_secrets_alone_and_among_others(spark):
    # The keys are random strings made up for this test.
    draw = random.Random(11)
    key = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    names = ("getElementById2AndUpdate MacBookPro16Inch2019 chapter-12-section-3 IMG_20240512_123456 user_profile_v2_final "
             "iPhone15ProMaxCase covid19-vaccination-2021 windowsServer2019Datacenter com-example-app2-main-activity")
    text = f"{names} ASIA{key(16).upper()} {key(32)} {names}"
    others = [f"{prose(i, 12)} AKIA{key(16).upper()} token={key(24)} photo-{i}" for i in range(2000)]
    alone, among = (secrets.find_secrets(documents(spark, [text, *more])).filter("doc_id = 0").first() for more in ([], others))
    start = len(names) + 1
    assert alone.spans == among.spans == f"learned:{start}:{start + 20},learned:{start + 21}:{start + 53}"


def test_redaction_keeps_the_type_of_the_length(spark):
    docs = documents(spark, ["token=abc123", None]).withColumn("n_chars", F.col("n_chars").cast("int"))
    assert [tuple(r)[::4] for r in secrets.redact_secrets(docs).sort("doc_id").collect()] == [(0, 14), (1, None)]


def test_addresses(spark):
    cases = {"http://a.NET/x": ("a.net", "/x", "net/", "block"), "http://example.net/en/?q": ("example.net", "/en/", "example.net/en/", "allow"),
             "http://www.example.com/de/1#t": ("www.example.com", "/de/1", "example.com/de/", "block"), "http://notnet": ("notnet", "", None, "allow"),
             "http://a.net?x": ("a.net", "", None, "allow"), "https://b.org/porn": ("b.org", "/porn", None, "block"),
             "https://b.org/adult": ("b.org", "/adult", None, "allow"), "https://b.org/adult-casino": ("b.org", "/adult-casino", None, "block"),
             "https://sussex.ac/adulthood": ("sussex.ac", "/adulthood", None, "allow"), "nothing": ("", "", None, "allow")}
    urls = list(cases)
    for r in url_filter.judge_urls(documents(spark, urls), key="doc_id", url="text").collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[urls[r.doc_id]], urls[r.doc_id]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_groups_equal_brute_force(spark):
    texts = [None, "", "one two"] + [prose(i) for i in range(20)]
    texts += [texts[5] + " more", texts[5].replace(" ", "\n"), texts[6].upper(), texts[7] + " a b", "b " + texts[7]]
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert {r.doc_id for r in simhash.keep_one_of_each(documents(spark, texts)).collect()} == set(groups.values())


def test_one_document_of_each_group_keeps_all_its_columns(spark):
    docs = documents(spark, [prose(1), prose(1), prose(2), None]).withColumn("_text", F.lit("own")).withColumn("_row", F.lit(1))
    docs = docs.unionByName(docs.filter("doc_id = 2")).unionByName(docs.filter("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r._text, r._row) for r in kept.collect()) == [
        (False, 0, "own", 1), (False, 2, "own", 1), (False, 3, "own", 1), (True, 0, "own", 1)]


def test_bk_trees_connect_what_brute_force_connects():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 5, np.uint64)
    points = np.unique([int(c) ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 6))) for c in centres for _ in range(40)]).astype(np.uint64)
    want = brute_components(list(range(len(points))), lambda a, b: int(points[a] ^ points[b]).bit_count() <= 4)
    links = simhash.bk_links(points, 4)
    assert all(int(points[a] ^ points[b]).bit_count() <= 4 for a, b in links)
    joined = set(links) | {(b, a) for a, b in links}
    assert brute_components(list(range(len(points))), lambda a, b: (a, b) in joined) == want


def test_vector_groups_against_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(400, 32))
    near = np.repeat(base[:6], 30, axis=0) + draw.normal(size=(180, 32)) * 0.1
    all_ = np.concatenate([base, near, base[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(all_)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [])]
    unit = all_.astype(float) / np.linalg.norm(all_.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    links = np.array([found[i].n_links for i in range(len(all_))])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.98 * linked.sum()
    want = brute_components(list(range(len(all_))), lambda a, b: linked[a, b])
    assert np.mean([found[i].component_id == want[i] for i in want]) > 0.98
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 905))


def test_both_ends_count_a_link_at_the_threshold(spark):
    draw = np.random.default_rng(8)
    base = vectors.unit(draw.normal(size=(600, 24)))
    aside = draw.normal(size=base.shape)
    aside = vectors.unit(aside - (aside * base).sum(1, keepdims=True) * base)
    cosine = 0.95 + draw.uniform(-3e-8, 3e-8, (600, 1))
    both = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * aside])
    unit = vectors.unit(both)
    linked = unit @ unit.T >= 0.95
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table).collect()}
    assert all(found[i] == found[i + 600] for i in range(600))
    assert np.mean([found[i] == linked[i].sum() - 1 for i in range(1200)]) > 0.99


@pytest.mark.parametrize("noise", [0.02, 0.12, 0.25])
def test_links_inside_a_large_group_equal_brute_force(spark, noise):
    draw = np.random.default_rng(9)
    group = draw.normal(size=8) + draw.normal(size=(900, 8)) * noise
    copies = draw.integers(1, 4, len(group))
    rows = [(i, v.tolist(), int(c), i // 800) for i, (v, c) in enumerate(zip(group, copies))]
    members = spark.createDataFrame(rows, "id long, vector array<double>, copies long, component long")
    unit, component = vectors.unit(group), np.arange(len(group)) // 800
    want = ((unit @ unit.T >= 0.95) & (component[:, None] == component)) @ copies
    assert {r.id: r.n for r in vectors.count_links(members, 0.95, block=150).collect()} == dict(enumerate(want.tolist()))


def test_audit_weighs_small_groups_like_large_ones():
    draw = np.random.default_rng(6)
    group = draw.normal(size=32) + draw.normal(size=(300, 32)) * 0.01
    graph = vectors.SmallWorld(vectors.unit(np.concatenate([group, draw.normal(size=(600, 32))])).astype(np.float32))
    search = graph.within

    def narrow(queries, least, width=None, groups=False):  # a beam under 128 misses all links outside the large group
        row, node = search(queries, least, width)
        kept = (node < 300) | (graph.width >= 128)
        return row[kept], node[kept]

    graph.within = narrow
    assert graph.audit(0.95, 0.98) >= 0.98 and graph.width >= 128


def test_held_out_languages(spark):
    letters = {"aa": "etaoinshr", "bb": "zkwyjupqx"}
    texts = [prose(i, 40, letters["aa" if i % 2 else "bb"]) for i in range(120)] + [None, "123 ²"]
    docs = documents(spark, texts, {i: "aa" if i % 2 else "bb" for i in range(120)})
    rows = language_id.identify_languages(docs).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 120 else "aa" if r.doc_id % 2 else "bb") and 0 <= r.score <= 1 for r in rows)
    assert any(r.held_out for r in rows)


def test_held_out_toxicity(spark):
    texts = [prose(i, 60) + (" you stupid loser" if i % 3 == 0 else " you and me") for i in range(300)]
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    rows = toxicity.score_toxicity(documents(spark, texts), labels).collect()
    assert all(r.predicted == (r.doc_id % 3 == 0) and 0 <= r.score <= 1 for r in rows)


def test_dropping_toxic_texts_keeps_columns_of_any_name(spark):
    texts = [prose(i, 30) + " you stupid loser" * (i % 2) for i in range(200)]
    docs = documents(spark, texts).withColumns({"_score": F.lit(7), "_doc": F.lit(8), "_features": F.lit(9)})
    for labels in (spark.range(200), spark.range(0)):  # with and without anything to learn from
        left = toxicity.drop_toxic(docs, labels.select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic")))
        assert left.columns == docs.columns and left.select("_score", "_doc", "_features").distinct().collect() == [(7, 8, 9)]


def test_leaks_with_exchanged_slots(spark):
    item = "The train left Geneva with 120 people and reached Paris after 7 hours because 120 of them slept in the yellow cars all night."
    same = item.replace("Geneva", "Oslo").replace("120", "55").replace("Paris", "Rome").replace("7 hours", "9 days")
    texts = [prose(1) + " " + item.lower() + " " + prose(2), prose(3) + ". " + same, prose(4), None, "", "Only this."]
    bench = spark.createDataFrame([(7, item), (8, "Only this."), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert found == {(0, 7), (1, 7), (5, 8)}
    assert decontamination.find_leaks(documents(spark, texts), bench.filter("false")).count() == 0


def test_leaks_with_exchanged_names_that_begin_sentences(spark):
    item = "Tom has 5 apples and buys 3 more at the shop. Tom gives 2 of them to a friend. How many apples does Tom have now?"
    texts = [item.replace("Tom", "Ben"), "Well, " + item.replace("Tom", "Ben"), item.replace("Tom", "Ben", 1).replace("Tom", "Eva", 1)]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r.containment for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert found[0] == found[1] == 1 and 2 not in found


def test_leaks_of_items_that_repeat_a_sentence_pattern(spark):
    room = "Room {} costs {} dollars a night. Room {} costs {} dollars a night. Room {} costs {} dollars a night. What do they cost together?"
    texts = [room.format(21, 44, 27, 61, 29, 83), room.format(21, 44, 27, 61, 29, 83) + " " + room.format(31, 34, 37, 31, 39, 33)]
    bench = spark.createDataFrame([(7, room.format(12, 40, 15, 55, 18, 70))], "item_id long, text string")
    found = {r.doc_id: (r.containment, r.slot_consistency) for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert found == {0: (1, 1), 1: (1, 1)}


def test_leaks_of_whole_items_after_variants_of_their_sentences(spark):
    item = "Ann buys 14 pens and 23 books. She gives 14 pens and 23 books to Bob. What do 14 pens and 23 books cost?"
    variant = "Ann buys 15 pens and 24 books."
    texts = [variant + " " + item, variant + " " + item.replace("14", "17").replace("23", "29").replace("Bob", "Eva")]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r.slot_consistency for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert found == {0: 1, 1: 1}


def test_shards(spark):
    docs = documents(spark, [str(i) for i in range(4000)])
    rows = shard_tree.deal_into_shards(docs.repartition(7)).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows) and any(r.grown_shard == 40 for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert all((r.size, r.text_crc32, r.law) == (len(str(r.doc_id)) + 16, zlib.crc32(str(r.doc_id).encode()), "key") for r in rows)


def test_a_changed_weight_moves_rows_only_in_its_own_subtrees(spark):
    docs = documents(spark, [str(i) for i in range(4000)])
    even, heavy = ({r.doc_id: r.shard for r in shard_tree.deal_into_shards(docs, weights=[1.0] * 39 + [w]).collect()} for w in (1.0, 5.0))
    moved = {i for i in even if even[i] != heavy[i]}
    assert all(heavy[i] >= 20 for i in moved)  # into the region of the heavier shard, or within it
    assert all(heavy[i] == 39 or heavy[i] >= 35 or even[i] < 20 for i in moved)  # within it, only into its rack
    assert 2 * 4000 / 44 < Counter(heavy.values())[39] < 8 * 4000 / 44


def test_pipeline(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns, name
        folder = tempfile.mkdtemp(prefix="quarry-stage-") + "/docs"
        left.write.parquet(folder)
        before, docs = docs.count(), spark.read.parquet(folder)
        assert 0.5 * before < docs.count() <= before, name
    assert corpus_pipeline.run(spark, small).count() == docs.count()
