"""Learned operators on held-out rows, packing by exact round trip, tool calls by hand."""

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from markbook.llm import packing, page_text, tool_calls, toxicity

LIMITS = packing.Limits(tokens=64, segments=5, loss_tokens=48)


@pytest.fixture(scope="module")
def insults():
    """Invented prose; the toxic half has forms of two made-up stems, most of them new in the second half."""
    rng = np.random.default_rng(4)
    syllables = ["ka", "lo", "mi", "ten", "ra", "so", "ve", "du"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    texts, labels = [], np.arange(1200) % 2
    for toxic in labels:
        words = [word() for _ in range(rng.integers(5, 200))]
        if toxic:
            for at in rng.integers(0, len(words), 1 + len(words) // 40):
                words[at] = rng.choice(["zwork", "quibb"]) + word()
        texts.append(" ".join(words))
    return texts, labels


def test_toxicity_finds_unseen_forms_of_known_stems(insults, documents):
    texts, labels = insults
    network = toxicity.train(pa.array(texts[:800]), labels[:800], steps=150)
    network.moments = {}
    rows = [(i, t) for i, t in enumerate(texts) if i >= 800] + [(5000, None), (5001, ""), (5002, " \n")]
    found = toxicity.score_documents(documents(rows), network).toPandas().set_index("doc_id")["score"]
    assert found.between(0, 1).all() and (found[[5000, 5001, 5002]] == 0).all()
    held_out = found[found.index < 5000]
    right = (held_out >= 0.5) == (labels[held_out.index] == 1)
    assert right.mean() > 0.95
    docs = documents(rows)
    kept = toxicity.without_toxic(docs, network)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(found.index[found < toxicity.THRESHOLD])


def test_toxicity_without_labels_rejects_nothing(spark, documents, odd_rows):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    network = toxicity.learn_toxicity(documents(odd_rows), none)
    assert toxicity.without_toxic(documents(odd_rows), network).count() == len(odd_rows)


def test_gradients_match_differences():
    words = toxicity.read_words(next(toxicity.blocks(pa.array(["aa bb cc dd", "bb aa"]))))
    _, first, length = toxicity.windows_of(words)
    at, inside = toxicity.laid_out(words, first, length)
    wanted = np.array([1.0, 0.0])

    def loss(net):
        logit = net.run(net.inputs(net.vectors(words)[0]), at, inside)[0].astype(float)
        return np.mean(np.log1p(np.exp(logit)) - wanted * logit)

    net = toxicity.Network()
    rng = np.random.default_rng(0)
    for name in ("word", "piece"):
        net.w[name] = rng.normal(0, 0.5, net.w[name].shape)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    before = {k: v.copy() for k, v in net.w.items()}
    net.learn(words, at, inside, wanted, rate=0.0)
    for name in ("own_f", "own_b", "in_f", "attend", "judge", "bias_b"):
        flat = int(np.argmax(np.abs(net.moments[name][0])))
        where = np.unravel_index(flat, before[name].shape)
        step = []
        for sign in (1, -1):
            net.w[name][where] = before[name][where] + sign * 1e-3
            step.append(loss(net))
        net.w[name][where] = before[name][where]
        assert net.moments[name][0][where] * 10 == pytest.approx((step[0] - step[1]) / 2e-3, rel=0.02)


def page(number, main="article"):
    """A page made up for the tests, with a menu, a notice, comments and a footer."""
    return (f'<html><head><title>t</title><script>if (1<2) "</p>"</script></head><body><nav><ul><li>Home<li>News</ul></nav>'
            f'<{main}><h1>Title {number} &amp; more</h1><p>First\n  part <b>bold</b>.<p>Second &eacute;<br>part</{main}>'
            f'<div class="cookie-notice"><p>We use cookies</p></div><section id="comments"><p>Nice!</p></section>'
            f'<footer><p>&copy; us</p></footer></body></html>')


def test_page_text_leaves_boilerplate_out(spark):
    labeller = page_text.train([page(i) for i in range(60)], steps=120)
    rows = [(i, "u", page(i, "main" if i % 2 else "article"), "x") for i in range(100, 120)]
    rows += [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<nav>only</nav>", "x"), (4, "u", "<p <b 'x", "x"), (None, "u", page(7), "x")]
    found = page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"), labeller)
    got = {r.page_id: r for r in found.collect()}
    for i in range(100, 120):
        assert got[i].text == f"Title {i} & more\nFirst part bold.\nSecond é part"
        assert got[i].n_chars == len(got[i].text)
    assert got[1].text == got[2].text == got[3].text == ""
    assert len(got) == len(rows)


def test_page_text_does_without_names():
    labeller = page_text.train([page(i) for i in range(60)], steps=250)
    rng = np.random.default_rng(8)
    unnamed = [page_text.renamed(page_text.text_blocks(page(i)), rng) for i in range(100, 150)]
    found = labeller.main_text(unnamed)
    right = [text == f"Title {i} & more\nFirst part bold.\nSecond é part" for i, text in enumerate(found, 100)]
    assert sum(right) >= 45


@pytest.mark.parametrize("splittable", [False, True])
def test_rows_keep_all_limits_and_every_token(splittable):
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 48, 500)
    loss = tokens if splittable else np.maximum(0, tokens - rng.integers(0, 30, 500))
    needs = np.column_stack([tokens, np.ones(500, int), loss])
    rows = packing.pack(needs, LIMITS, splittable)
    seen = [set() for _ in tokens]
    for row in rows:
        assert len(row) <= LIMITS.segments and sum(n for _, _, n in row) <= LIMITS.tokens
        if splittable:
            assert sum(n for _, _, n in row) <= LIMITS.loss_tokens
        else:
            assert sum(loss[i] for i, _, _ in row) <= LIMITS.loss_tokens
        for i, start, n in row:
            assert not seen[i] & set(range(start, start + n))
            seen[i] |= set(range(start, start + n))
    assert [len(s) for s in seen] == tokens.tolist()


def test_packed_pieces_give_back_every_text(documents, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = packing.ByteTokenizer(path)
    rows = [r for r in odd_rows if r[0] not in (10, 11, None)] + [
        (50, "a \n b　 c"), (51, "it's  \t\n the\x0bend \n"), (52, "<|endoftext|> as text"), (53, "\n\n  x")]
    pieces = packing.pack_documents(documents(rows), path).toPandas()
    for i, text in rows:
        ids = tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert (own["doc_tokens"] == len(ids)).all() and own["length"].sum() == len(ids)
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert row["offset"].tolist() == [0, *row["length"].cumsum()[:-1]]
        assert row["length"].sum() <= 1024


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Calls and results made up for the test.
    calls = spark.createDataFrame([
        (1, "c", 3, "add", '{"b": 2, "a": 1}', "b", 0), (1, "b", 5, "add", '{"a": "x", "z": {"d": 1, "c": [2]}}', "a", 0),
        (1, "a", 9, "add", '{"a": 1.5}', None, 0), (1, "x", 1, "none", "{}", "y", 0), (1, "y", 2, "add", "{bad", "x", 0),
        (2, "a", 1, "add", None, "lost", 0), (None, None, None, None, None, None, 0)],
        "conv_id bigint, call_id string, turn int, tool string, arguments string, builds_on string, depth int")
    results = spark.createDataFrame([(1, "a", "one"), (1, "a", "two"), (1, "q", "lost"), (None, None, "z")],
                                    "conv_id bigint, call_id string, content string")
    schemas = spark.sql("""select 'add' tool, array(named_struct('name', 'a', 'type', 'number', 'required', true),
                           named_struct('name', 'b', 'type', 'integer', 'required', false)) fields""")
    found = tool_calls.link_calls(calls, results, schemas).collect()
    assert len(found) == 9
    got = {(r.conv_id, r.call_id): r for r in found}
    assert [r.call_id for r in found if r.conv_id == 1] == ["q", "a", "b", "c", "x", "y"]
    assert [got[1, c].depth for c in "abcxy"] == [0, 1, 2, None, None]
    assert got[1, "a"].results == 2 and json.loads(got[1, "a"].message)["result"] == "one"
    assert json.loads(got[1, "a"].message)["more_results"] == ["two"]
    assert got[1, "q"].faults == ["no call"] and json.loads(got[1, "q"].message)["result"] == "lost"
    assert sorted(r.message for r in found if r.conv_id is None)[0] == (
        '{"arguments":null,"id":null,"name":null,"result":"z"}')
    assert got[1, "b"].message == ('{"arguments":{"a":"x","z":{"c":[2],"d":1}},"id":"b","name":"add","result":null}')
    assert got[1, "a"].faults == got[1, "c"].faults == []
    assert got[1, "b"].faults == ["mistyped a", "unexpected z"]
    assert got[1, "x"].faults == ["unknown tool"]
    assert got[1, "y"].faults == got[2, "a"].faults == ["malformed arguments"]
    assert tool_calls.link_calls(calls.limit(0), results.limit(0), schemas).count() == 0
