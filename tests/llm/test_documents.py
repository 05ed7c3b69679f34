"""Operators on documents against brute force, over rows with every oddity."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from markbook.llm import (components, line_dedup, mixing, near_duplicates, order_minhash, quality_rules,
                          sharding)
from markbook.session import Scratch

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_quality_measures_match_a_plain_count(documents, odd_rows):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))

    rows = quality_rules.measure(documents(odd_rows)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *plain(t)) for i, t in odd_rows)


def test_policies_and_ablation_read_only_the_bits(documents):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = documents([(1, prose), (2, "short"), (3, prose.upper()), (4, "# " * 40 + prose), (5, None)])
    ledger = quality_rules.ledger(quality_rules.measure(docs))
    assert {r.doc_id for r in ledger.where(~quality_rules.rejects("full-1")).collect()} == {1}
    found = {r.rule: (r.failed, r.only_this_rule) for r in quality_rules.ablation(ledger, "full-1").collect()}
    assert found["too_short"] == (2, 2)
    assert found["capitals"] == (1, 1)
    assert found["word_length"] == (0, 0)


def test_order_minhash_compares_each_text_with_the_next(documents, odd_rows):
    rows = [r for r in odd_rows if r[0] not in (10, 11, None)]
    found = {r.doc_id: r for r in order_minhash.compare_with_next(documents(rows)).collect()}
    order = sorted(rows, reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        tail = len(text) // 3
        edited = text[:len(text) - tail] + after[:tail]
        own = order_minhash.fingerprint(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).digest()
        assert found[i].fingerprint == own.tobytes()
        assert found[i].near_next == order_minhash.likeness(own, order_minhash.fingerprint(after))
    repeated = order_minhash.compare_with_next(documents(odd_rows))
    assert repeated.count() == len(odd_rows)


def test_order_minhash_notices_order():
    parts = [" ".join(f"w{i * 37 + j}" for j in range(40)) for i in range(8)]
    text, moved = " ".join(parts), " ".join(parts[4:] + parts[:4])
    own = order_minhash.fingerprint(text)
    edited = order_minhash.fingerprint(text.replace("w5 ", "changed "))
    assert order_minhash.likeness(own, edited) > 0.8
    assert order_minhash.likeness(own, order_minhash.fingerprint(moved)) < order_minhash.likeness(own, edited) - 0.2


def brute_components(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {}
    for x, (i, _) in zip(label, rows, strict=True):
        ids[x] = min(v for v in (ids.get(x), i) if v is not None) if i is not None or ids.get(x) is not None else None
    return Counter((i, len(s), ids[x] if s else i) for x, s, (i, _) in zip(label, sets, rows, strict=True))


def test_near_duplicates_match_all_pairs(documents, odd_rows):
    rng = np.random.default_rng(0)
    rows = list(odd_rows)
    for group in range(6):
        base = [f"g{group}w{i}" for i in range(120)]
        for copy in range(12):
            words = list(base)
            for at in rng.integers(0, 120, copy % 5):
                words[at] = f"new{copy}x{at}"
            rows.append((100 + 20 * group + copy, " ".join(words)))
    found = near_duplicates.near_duplicates(documents(rows))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_components(rows)


def test_near_duplicates_around_a_shared_passage_are_found(documents):
    """Pairs made up for the test: all share a long passage, and each pair most of the rest."""
    passage = [f"common{i}" for i in range(330)]
    rows = []
    for pair in range(150):
        own = [f"p{pair}w{i}" for i in range(30)]
        for half in range(2):
            rows.append((2 * pair + half, " ".join(passage + own + [f"p{pair}h{half}w{i}" for i in range(50)])))
    found = near_duplicates.near_duplicates(documents(rows))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_components(rows)


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents(odd_rows)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[5] == 1 and not {6, 7} & set(ids)
    assert ids[11] == 1
    assert {1, 2, 3, 4, 8} <= set(ids)


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1, 60)] + [(7, 7), (None, 3), (900, 901)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"),
                                            Scratch(spark, "test")).collect()
    got = {r.node: r.component for r in found}
    assert all(got[i] == 100 for i in range(100, 161))
    assert all(got[i] == 1 for i in range(1, 60))
    assert got[901] == got[900] == 900
    assert len(found) == len(got)


def plain_line_dedup(rows):
    """Keep the first occurrence of each window, by id, text key and place.

    Windows are three sentences or lines, or fewer with more than 50 words.
    """
    first, out = {}, {}
    for key, text in rows:
        units = [(n, x) for n, line in enumerate(text.split("\n")) for x in re.split(r"(?<=[.!?] )(?=[^ ])", line)]
        gone = set()
        for at in range(len(units)):
            for width in (1, 2, 3):
                window = tuple(x.strip(" \t\r") for _, x in units[at:at + width])
                if len(window) < width or width < 3 and sum(x.count(" ") + 1 for x in window) <= 50:
                    continue
                k0, a0 = first.setdefault(window, (key, at))
                if (k0, a0) != (key, at):
                    gone |= set(range(max(at, a0 + width) if k0 == key else at, at + width))
        left = {}
        for i, (n, x) in enumerate(units):
            if i not in gone:
                left[n] = left.get(n, "") + x
        out[key] = "\n".join(left.values())
    return out


def test_repeated_passages_on_one_line_are_removed(documents):
    """Texts made up for the test."""
    long = " ".join(f"word{i}" for i in range(52))
    three = "It rained all day. Nobody went out! Was it cold?"
    rows = [(1, long), (2, "Own start.\n" + long + "\nOwn end."), (3, three),
            (4, "A line before.\nOwn words. " + three + " More own words.\nLast line."), (5, "Short. Text."),
            (6, "Short. Text.")]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert found == plain_line_dedup(rows)
    assert found[2] == "Own start.\nOwn end."
    assert found[4].startswith("A line before.\nOwn words. ") and "rained" not in found[4]
    assert found[1] == long and found[3] == three and found[6] == "Short. Text."


def test_repeated_lines_match_a_plain_scan(documents, odd_rows):
    rng = np.random.default_rng(1)
    rows = [(i, "\n".join(f"line {x}" for x in rng.integers(0, 6, rng.integers(0, 14)))) for i in range(20, 80)]
    rows += [r for r in odd_rows if r[0] is not None and r[1] is not None and r[0] not in (10, 11)]
    docs = documents(rows + [(1, None)])
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    wanted = plain_line_dedup(sorted(rows))
    found = {r.doc_id: r for r in got.collect()}
    assert {i: r.text for i, r in found.items()} == wanted | {1: None}
    assert all(r.n_chars == len(r.text or "") for r in found.values())
    # No line vanishes from the corpus.
    lines = lambda texts: {x.strip() for t in texts for x in t.split("\n")}
    assert lines(wanted.values()) == lines(t for _, t in rows)


def test_mixing_reaches_its_shares(documents, spark):
    docs = documents([(i, f"text number {i:05d}") for i in range(6000)])
    shares = spark.createDataFrame([("src0", 6.0), ("src1", 3.0), ("src2", 1.0)], "source string, share double")
    mixed = mixing.mix_sources(docs, shares, epochs=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, wanted in (("src0", 7200), ("src1", 3600), ("src2", 1200)):
        assert abs(counts[source] - wanted) < 5 * wanted ** 0.5
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, shares, epochs=2.0).collect())


@pytest.mark.parametrize("rate", [0.3, 4.0, 90.0])
def test_repetitions_follow_a_poisson_distribution(spark, rate):
    cdf, draws = mixing.with_poisson(spark.createDataFrame([(rate,)], "rate double")).select("cdf", "draws").first()
    chances = np.diff(cdf, prepend=0)
    mean = (chances * np.arange(len(cdf))).sum()
    assert abs(cdf[-1] - 1) < 1e-9
    assert abs(mean * draws - rate) < 1e-6
    assert abs((chances * np.arange(len(cdf)) ** 2).sum() - mean ** 2 - mean) < 1e-6


def test_mixing_keeps_odd_rows_apart(documents, odd_rows):
    assert set(mixing.mix_sources(documents(odd_rows), epochs=60.0).select("doc_id").distinct().toPandas()["doc_id"].dropna()) == set(range(1, 15))


def test_shards_are_even_and_slots_gapless(documents, odd_rows):
    rows = [(i, "x" * (i * 7919 % 3000)) for i in range(100, 2100)] + [(i, "hot text" * 20) for i in range(3000, 4000)]
    for table in (rows, odd_rows):
        docs = documents(table).select("doc_id", (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                                       F.xxhash64("text").alias("key"), F.xxhash64("doc_id", "text").alias("tie"))
        found = sharding.shard(docs, 8).toPandas()
        assert len(found) == len(table)
        for _, part in found.groupby("shard"):
            assert sorted(part["slot"]) == list(range(len(part)))
    docs = documents(rows).select("doc_id", (F.length("text") + 1).cast("bigint").alias("size"),
                                  F.xxhash64("text").alias("key"), F.xxhash64("doc_id").alias("tie"))
    sizes = sharding.shard(docs, 8).groupBy("shard").agg(F.sum("size")).toPandas().iloc[:, 1]
    assert sizes.max() < 1.02 * sizes.min()


def test_empty_tables_give_empty_results(documents):
    none = documents([])
    keyed = none.select("doc_id", F.lit(1).cast("bigint").alias("size"), F.xxhash64("text").alias("key"), F.xxhash64("doc_id").alias("tie"))
    for result in (quality_rules.measure(none), order_minhash.compare_with_next(none), near_duplicates.near_duplicates(none),
                   near_duplicates.keep_one_per_group(none), line_dedup.drop_repeated_lines(none),
                   mixing.mix_sources(none), sharding.shard(keyed, 8)):
        assert result.count() == 0


def test_marks_find_every_similar_pair():
    draw = np.random.default_rng(3)
    sets = []
    for size in (1, 3, 40, 900, 1400, 6000):
        base = draw.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
        # Overlaps on both sides of the threshold, and sets that differ in size alone.
        for share in (1, 0.95, 0.9, 0.86, 0.85, 0.8, 0.6):
            own = int(size * share)
            sets += [np.sort(np.append(base[:own], base[size:2 * size - own])), np.sort(base[:max(1, own)])]
    marks = [(s[:near_duplicates.SAMPLE] >> np.uint64(32)).astype(np.uint32) for s in sets]
    ids = np.arange(len(sets))
    members = near_duplicates.Members(ids, ids, np.array([len(s) for s in sets]), marks)
    found = set(map(tuple, near_duplicates.alike(members, members).T.tolist()))
    overlap = {(i, j): len(np.intersect1d(sets[i], sets[j])) for i in ids for j in ids if i < j}
    score = {(i, j): both / (len(sets[i]) + len(sets[j]) - both) for (i, j), both in overlap.items()}
    assert {p for p, s in score.items() if s >= 0.75} <= found
    assert not {p for p, s in score.items() if s < 0.6} & found
    assert all(score[p] >= 0.74 for p in found if max(len(sets[p[0]]), len(sets[p[1]])) <= near_duplicates.SAMPLE)
