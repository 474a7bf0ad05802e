"""Corpus operators against plain Python versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from ridewire.llm import (
    fingerprints,
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    repeated_passages,
    secret_scan,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"  # the last name clashes on purpose


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()) + str(rng.randrange(40))
            for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: near copies, exact copies, odd white space, nulls and a long text."""
    rng = random.Random(5)
    out = []
    for group in range(12):
        base = sentence(rng, 60)
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(60)] = "changed" + str(rng.randrange(9))
            out.append((len(out), " ".join(copy), f"s{group % 3}", "x"))
    out += [(100, "", "s0", None), (101, None, None, None), (102, " \t\n", "é", "x"), (103, "One", "s1", "x"),
            (104, "one", "s1", "x"), (105, " ".join(sentence(rng, 9000)), "s2", "x"), (None, "no id here", "s2", "x"),
            (3, out[3][1], "s0", "x"), (106, "naïve 😀 text, with\x0bbreaks\r\n", None, "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i:i + 2]) for i in range(max(len(w) - 1, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.keep_first_of_each_group(docs, words=2)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter({i for i, g in group.items() if i == g} | {None})
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def template_family() -> dict[int, str]:
    """Made-up texts on one template, each just too different from the rest but for pairs of them."""
    template = [f"form{i}" for i in range(151)]
    return {i: " ".join(template + [f"pair{i // 2}x{j}" for j in range(4)] + [f"own{i}x{j}" for j in range(16)])
            for i in range(400)}


def test_similar_pairs_in_a_template_family(spark):
    texts = template_family()
    sets = {i: set(zip(words(t), words(t)[1:], strict=False)) for i, t in texts.items()}
    assert all((100 * len(sets[0] & sets[i]) >= 80 * len(sets[0] | sets[i])) == (i == 1) for i in range(1, 400))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in texts}


def test_secrets_match_plain_expressions(spark, empty):
    # Credentials below are made up for the test.
    texts = ["token=token:abcdefgh token=abc password = 'hunter22' é😀 API_KEY:\"zzzzzz1\" x",
             "AKIA" + "A" * 16 + " AKIAAKIA" + "B" * 20 + " 😀" + "ab" * 20, "toſen=abcdefgh", "", None,
             "secret=tokentoken=1234567 api_key = apikey=123456789", "clean text"]
    assign = re.compile(r"(?:(?i:(password|passwd|secret|token|api_?key)))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                        re.A)
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (1, texts[5])], "doc_id long, text string")
    for row in secret_scan.scan_secrets(docs, secret_scan.BASE_RULES).collect():
        text = row.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.rule, s.end) for s in row.secrets] == sorted(want)
    clean = secret_scan.redact_secrets(docs)
    assert clean.count() == docs.count() and clean.columns == docs.columns
    assert "clean text" in {r.text for r in clean.collect()}
    assert not any("hunter22" in (r.text or "") for r in clean.collect())
    assert secret_scan.scan_secrets(empty).count() == 0


def test_packing_keeps_every_token(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.tokenized_pieces(docs, path, 512)
    packed = packing.pack_sequences(pieces, 512, max_documents=8, max_attention=512 ** 2).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.update((doc_id, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes()))
                    for k in range(0, len(ids), 512))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == sum(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r.length)
    assert all(sum(s) <= 512 and len(s) <= 8 for s in sequences.values())
    assert packing.pack_sequences(packing.tokenized_pieces(empty, path)).count() == 0


def test_pipeline_packs_the_token_ids(spark, docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = corpus_pipeline.pack_documents(spark, docs, "").collect()
    assert all(len(r.ids) == r.length for r in packed)
    texts = []
    for _, pieces in itertools.groupby(sorted(packed, key=lambda r: (r.doc_id is None, r.doc_id, r.start)),
                                       lambda r: r.doc_id):
        texts.append([i for r in pieces for i in r.ids])
    want = {}
    for doc_id, text, *_ in rows:
        want.setdefault(doc_id, []).extend([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    assert sorted(map(sorted, texts)) == sorted(map(sorted, want.values()))
    assert [i for r in packed if r.doc_id == 105 for i in r.ids if r.piece == 0] == want[105][:4096]


def test_token_ids_stay_out_of_the_packing_tasks(spark):
    pieces = spark.createDataFrame([(1, 3, [7, 8, 1]), (2, 2, [9, 1])], "doc_id long, length long, ids array<int>")
    packed = packing.pack_sequences(pieces, 4)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    tasks = [line for line in plan.splitlines() if "MapInArrow" in line]
    assert tasks and not any("ids#" in line for line in tasks)
    assert sorted((r.doc_id, r.ids, r.offset) for r in packed.collect()) == [(1, [7, 8, 1], 0), (2, [9, 1], 0)]


def plain_weights(texts: list[list[str]], count: Counter, pairs: Counter) -> dict[int, list[float]]:
    """Mixture weights by context bucket; every text is predicted from the counts of the others."""
    seen, total, types = {}, sum(count.values()), len(count)
    for text in texts:
        own, own_pairs = Counter(text), Counter(zip(["\n", *text], text, strict=False))
        for v, w in zip(["\n", *text], text, strict=False):
            context = count[v] - own[v]
            seen.setdefault(context.bit_length(), []).append((
                (pairs[v, w] - own_pairs[v, w]) / max(context, 1),
                (count[w] - own[w]) / (total - len(text)), 1 / (types + 1)))
    weights, prior = {}, [0.2, 0.7, 0.1]
    for bucket in range(40):
        weight, pull = ([0.0, 0.9, 0.1], [0.0, 9.0, 1.0]) if bucket == 0 else (prior, [10 * p for p in prior])
        for _ in range(200 if bucket in seen else 0):
            new = list(pull)
            for estimates in seen[bucket]:
                mixed = sum(w * e for w, e in zip(weight, estimates, strict=True))
                new = [n + w * e / mixed for n, w, e in zip(new, weight, estimates, strict=True)]
            weight = [n / sum(new) for n in new]
        weights[bucket] = weight
        prior = weight if bucket else prior
    return weights


def test_language_model_base_and_gain(docs, rows, empty):
    learned = docs.withColumn("learn", docs["doc_id"] % 4 != 0)
    scored = language_model.score_texts(learned).collect()
    tokens = [[*words(text), "\n"] for _, text, *_ in rows]
    count = Counter(w for (i, *_), t in zip(rows, tokens, strict=True) if i is not None and i % 4 for w in t)
    total, types = sum(count.values()), len(count)
    want = sorted((-1 if i is None else i, len(t), sum(count[w] > 0 for w in t), round(sum(
        math.log10((count[w] + 0.1) / (total + 0.1 * (types + 1))) for w in t), 6))
        for (i, *_), t in zip(rows, tokens, strict=True))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6))
                  for r in scored) == want
    pairs = Counter(p for (i, *_), t in zip(rows, tokens, strict=True) if i is not None and i % 4
                    for p in zip(["\n", *t], t, strict=False))
    weights = plain_weights([t for (i, *_), t in zip(rows, tokens, strict=True) if i is not None and i % 4], count, pairs)
    plain = sorted(sum(math.log10(sum(w * e for w, e in zip(weights[count[v].bit_length()], (
        pairs[v, w] / max(count[v], 1), count[w] / total, 1 / (types + 1)), strict=True)))
        for v, w in zip(["\n", *t], t, strict=False)) for t in tokens)
    assert sorted(r.score for r in scored) == pytest.approx(plain, rel=0.01)
    held_out = [r for r in scored if not r.learn]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(empty.selectExpr("*", "true as learn")).count() == 0


def test_mix_meets_its_targets(docs, rows, empty):
    mix = mixing.mix_sources(docs)
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    by_source = {}
    for r in found:
        entry = by_source.setdefault(r.source, [r.source_size, r.target, 0])
        entry[2] += r.taken
    total = sum(size for size, *_ in by_source.values())
    assert sum(target for _, target, _ in by_source.values()) == pytest.approx(1.5 * total)
    assert all(target <= 2 * size + 1e-9 and abs(taken - target) < 1 for size, target, taken in by_source.values())
    taken = mixing.take_mix(docs, mix)
    assert taken.columns == docs.columns
    assert sum(len(words(r.text)) for r in taken.collect()) == sum(r.taken for r in found)
    assert mixing.mix_sources(empty).count() == 0


def test_fingerprints_follow_the_order_of_ids(docs, rows, empty):
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(((i, t or "") for i, t, *_ in rows if i is not None and i > 3))
    for (i, text), (_, after) in zip(order, order[1:], strict=False):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text) and 0 <= found[i].near_edited <= 1
    assert found[105].near_edited > 0.4 > found[105].near_next
    data = os.urandom(20_000)
    assert fingerprints.likeness(fingerprints.chunks(data), fingerprints.chunks(b"shift" + data)) > 0.95
    assert fingerprints.compare_with_next(empty).count() == 0


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(1)
    space = rng.normal(size=(3000, 8))
    space[10:40] = space[5]  # thirty copies of one vector
    vectors = [(i, v.tolist()) for i, v in enumerate(space)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] + [1.0] * 7)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 50):
        far = np.sqrt(((space - space[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        want = np.lexsort((np.arange(3000), far))[:10].tolist()
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(want))
    assert hits >= 0.9 * 600
    few = table.filter("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).count() == 12
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)
    space = np.random.default_rng(3).normal(size=(5000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(space)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 25 = 0")).collect()
    hits = 0
    for query in range(0, 5000, 25):
        far = ((space - space[query]) ** 2).sum(axis=1)
        far[query] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.95 * 2000


def test_toxicity_recognises_unseen_inflections(spark, empty):
    rng = random.Random(2)
    # "grumsch" is an insult made up for the test.
    texts = [(i, " ".join(sentence(rng, 40) + (["grumsch" + rng.choice("abcde")] * 2 if i % 4 == 0 else [])))
             for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"))
    new = spark.createDataFrame([(1, "alder3 birch4 grumschz elm5 fir6"), (2, "alder3 birch4 elm5 fir6"), (3, None),
                                 (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(new, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])
    blank = toxicity.fit_toxicity(empty, empty.selectExpr("doc_id", "0 as toxic"))
    assert toxicity.score_toxicity(new, blank).count() == 4


def test_toxicity_takes_any_character(spark):
    """Control characters and characters beyond 16 bits are letters like others, in labelled texts too."""
    odd = ["\x02a\x03 b\x03\x03", "\U00020003\U00020003 c", "\x03", "plain words"]
    docs = spark.createDataFrame([(i, odd[i % 4]) for i in range(40)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 1) as toxic"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 40 and scores[1] > 0.5 > max(scores[0], scores[2], scores[3])
    keys, owner = toxicity._sequences(pa.array(["a\x03", "", "é\U0001F600"]))
    assert owner.tolist() == [0, 0, 0, 1, 2, 2, 2] and len(set(keys.tolist())) == 7


def test_other_columns_may_have_any_names(spark):
    """The password is made up for the test."""
    names = ["candidate_id", "_rules", "_secrets", "_others", "size", "_size", "_taken", "_id", "_texts", "a.b", "_gone"]
    rows = [(1, "password=hunter22 here", "s", *range(11)), (2, "two words", "s", *range(11)), (2, "two words", "s", *range(11))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in names))
    scanned = secret_scan.scan_secrets(table)
    assert scanned.columns == [*table.columns, "secrets"] and scanned.count() == 3
    clean = secret_scan.redact_secrets(table)
    assert sorted(r[1] for r in clean.collect()) == ["[secret] here", "two words", "two words"]
    mixed = mixing.take_mix(clean, mixing.mix_sources(clean))
    assert mixed.columns == table.columns and all(tuple(r[3:]) == tuple(range(11)) for r in mixed.collect())
    assert near_duplicates.keep_first_of_each_group(table).columns == table.columns


def test_licences_and_repeated_passages(spark, docs, empty):
    passage = " ".join(f"shared{i}" for i in range(50))
    texts = [(1, f"Intro.\n{passage}"), (2, f"{passage} more\nLICENSED under the MIT license"), (3, "Nothing here"),
             (4, None), (5, "This Source Code Form is subject to the terms of the\nMozilla Public License, v. 2.0. If a "
              "copy of the MPL was not distributed with this file,\nYou can obtain one at http://mozilla.org/MPL/2.0/.")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    names = {r.doc_id: r.licence for r in license_scan.scan_licences(table).collect()}
    assert names == {1: None, 2: "MIT", 3: None, 4: None, 5: "MPL-2.0"}
    found = {(r.doc_id, r.line, r.first_doc_id, r.removed) for r in repeated_passages.repeated_passages(table).collect()}
    assert found == {(1, 2, 1, False), (2, 1, 1, True)}
    assert license_scan.scan_licences(empty).count() == repeated_passages.repeated_passages(empty).count() == 0


def test_passages_across_and_inside_lines(spark):
    """Made-up texts: one passage in short lines, inside a long line and, edited, in other lines."""
    rng = random.Random(8)
    passage = [f"shared{i}" for i in range(60)]
    own = [[f"own{d}x{rng.randrange(10 ** 6)}" for _ in range(80)] for d in range(6)]
    edited = [*passage[:45], "edited", *passage[46:]]
    texts = {
        1: "é😀 start\n\n" + "\n".join(" ".join(passage[i:i + 6]) for i in range(0, 60, 6)) + "\n" + " ".join(own[1]),
        2: " ".join(own[2][:40] + [w.upper() for w in passage] + own[2][40:]),
        3: " ".join(own[3]) + "\n" + "\n".join(" ".join(edited[i:i + 9]) for i in range(0, 60, 9)),
        4: " ".join(own[4] + passage[:29]),
        5: " ".join(own[5] + passage[30:]),
    }
    table = spark.createDataFrame([*texts.items(), (2, texts[2])], "doc_id long, text string")
    found = repeated_passages.repeated_passages(table).collect()
    covered = {(r.doc_id, w) for r in found for w in words(texts[r.doc_id][r.start:r.end])}
    assert covered >= {(d, w) for d in (1, 2) for w in passage} | {(3, w) for w in edited}
    assert covered >= {(5, w) for w in passage[30:]}
    assert not any(w.startswith("own") for _, w in covered) and not any(d == 4 for d, _ in covered)
    assert all(r.first_doc_id == 1 and r.removed == (r.doc_id != 1) for r in found)
    assert {r.line for r in found if r.doc_id == 1} == {3}


def test_passages_leave_no_signatures_behind(spark, monkeypatch):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (written.append((path, self._df.columns)), write(self, path))[1])
    line = " ".join(f"word{i}" for i in range(40))
    table = spark.createDataFrame([(1, line), (2, f"{line} more")], "doc_id long, text string")
    found = repeated_passages.repeated_passages(table)
    steps = [path.removeprefix("file:") for path, columns in written if {"bands", "anchor"} & set(columns)]
    assert len(steps) == 2 and not any(os.path.exists(path) for path in steps)
    assert {r.doc_id for r in found.collect()} == {1, 2}


@pytest.mark.parametrize("crowded", [1, 10_000])
def test_equal_runs_match_all_windows(spark, monkeypatch, crowded):
    """Made-up texts cut from one source, so that passages overlap, repeat and begin anywhere."""
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "STRETCHES", 20)
    rng = random.Random(3)
    source = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = {}
    for doc in range(30):
        parts = [source[at:at + rng.randrange(5, 90)] for at in (rng.randrange(380) for _ in range(4))]
        texts[doc] = "é\n" + "\n ".join(" ".join(part) + f" own{doc}x{i}" for i, part in enumerate(parts))
    texts[30] = texts[4]
    holders = {}
    for doc, text in texts.items():
        w = words(text)
        for at in range(len(w) - 11):
            holders.setdefault(tuple(w[at:at + 12]), []).append((doc, at))
    expected = {place for places in holders.values() if len({doc for doc, _ in places}) > 1 for place in places}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string").selectExpr(
        "doc_id", "xxhash64(text) as version", "text")
    found = repeated_passages._equal_runs(table, 12).collect()
    covered = set()
    for r in found:
        text = texts[r.doc_id]
        assert len(words(text[r.start:r.end])) == r.n_words and r.line == text[:r.start].count("\n") + 1
        before = len(words(text[:r.start]))
        covered |= {(r.doc_id, before + i) for i in range(r.n_words - 11)}
    assert covered == expected
    assert all(r.first_doc_id <= r.doc_id for r in found)


def test_stretches_of_windows_travel_as_one_row():
    """Made-up text: the rows that are exchanged grow with the anchors, not with the windows."""
    text = " ".join(f"word{i}" for i in range(2000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "version": [1], "text": [text]})
    places = next(repeated_passages._anchors(30)([batch])).column("place").to_pylist()
    batch = pa.RecordBatch.from_pydict({
        "doc_id": [1], "version": [1], "last_doc_id": [1], "text": [text], "places": pa.array([places], pa.list_(pa.int32())),
        "crowded": pa.array([[]], pa.list_(pa.int32()))})
    rows = next(repeated_passages._stretches(30)([batch]))
    assert sum(len(d) for d in rows.column("digests").to_pylist()) == 1971 and rows.num_rows < 300


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.pack_documents])
def test_workers_get_long_documents_in_small_batches(spark, sf0001, stage):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    try:
        stage(spark, spark.createDataFrame([(1, "a short text")], "doc_id long, text string"), sf0001)
        docs = spark.range(2000, numPartitions=1).selectExpr("id as doc_id", "repeat('word ', 2000) as text")  # 20 MB
        sizes = [row.size for row in docs.mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"size": [batch.nbytes]}) for batch in batches), "size long").collect()]
        assert sum(sizes) > 20_000_000 and max(sizes) < 5_000_000
    finally:
        spark.conf.set(limit, before)


def test_tokenizer_gets_new_words_in_portions():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    asked = []

    class Counting:
        def encode_batch_fast(self, words, **options):
            asked.append(len(words))
            return plain.encode_batch_fast(words, **options)

    coder._tokenizer = Counting()
    text = " ".join(f"x{i}y" for i in range(2500))
    offsets, ids = coder.encode(pa.array([text]), 1)
    assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]
    assert offsets.tolist() == [0, len(ids)]
    assert sum(asked) >= 2500 and max(asked) <= 1000
