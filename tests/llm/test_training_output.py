"""Fill-in-the-middle examples, filter audits and token files against plain Python, on texts made up for the tests."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursecast.llm import fill_in_middle, filter_audit, queries, token_files
from coursecast.llm.fill_in_middle import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from coursecast.llm.spans import SpanTable

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, output string, part string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts():
    rng = random.Random(5)
    stems = ["ka", "Lo", "mi", "é", "ß漢", "x1", "#", " ", " ", "\n", " ", "don't", "😀", "WE "]
    made = ["".join(rng.choice(stems) for _ in range(rng.choice([1, 3, 40, 900]))) for _ in range(120)]
    return [None, "", " \n ", "a", "<P>", "holds <M> a mark", "a" * 70000, "!" * 70000, "copy copy", "copy copy", "copy copy",
            "long" * 20 + " " + "long" * 20 + " " + "long" * 19, "plenty of words here " * 60, "<|endoftext|> é ́x",
            "Ends, <|ENDOFTEXT|>.x a.B.,c it's. =\u0338 a=\u0338 A,\u0301 Café\u0301. É.É", *made]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with NULLs, copies, repeated rows and columns named like results."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(3 * i % 1000, t, None, [None, "", "s", "t"][i % 4], None, "old", "old") for i, t in enumerate(_texts())]
    rows += [rows[20], (None, "no key here", None, "s", None, None, None), (None, "copy copy", None, "s", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    labels = [(3 * i % 1000, i % 2, int(i % 3 == 0)) for i in range(0, 100, 2)] + [(6, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(spark, folder):
    return [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def test_equal_spans_are_found_by_their_bytes():
    rng = random.Random(2)
    made = [bytes(rng.choice(b"ab") for _ in range(rng.choice([1, 2, 7, 8, 9, 31, 32, 33, 50]))) for _ in range(3000)]
    made += [b"z" * 40 + b"1", b"z" * 40 + b"2", b"z" * 40 + b"1"]
    ends = np.cumsum([len(m) for m in made])
    group = np.array([rng.randrange(3) for _ in made])
    table = SpanTable(np.frombuffer(b"".join(made), np.uint8), ends - [len(m) for m in made], ends, group)
    keys = list(zip(made, group.tolist()))
    assert len(table.distinct) == len(set(keys))
    assert all(keys[k] == keys[first] for k, first in enumerate(table.first))


def test_spans_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(SpanTable, "_hash", lambda self: np.zeros(len(self.starts), np.uint64))
    table = SpanTable(np.frombuffer(b"abcab", np.uint8), np.array([0, 2, 3, 0]), np.array([2, 3, 5, 1]))
    assert [table.first[0] == table.first[2], len(table.distinct)] == [True, 3]


def test_boundary_sets_select_and_rank_like_a_sorted_list():
    rng = np.random.default_rng(3)
    few, many = rng.choice(1 << 16, 500, replace=False), rng.choice(1 << 16, 30000, replace=False) + (3 << 16)
    members = np.unique(np.concatenate([few, many, np.arange(5000, 60000) + (1 << 16)]))
    held = BoundarySet.of(members)
    assert [type(c) for c in held.containers] == [ArrayContainer, RunContainer, BitmapContainer]
    assert len(held) == len(members)
    assert np.array_equal(held.select(np.arange(len(members))), members)
    probes = np.concatenate([rng.integers(0, 5 << 16, 20000), members, [0, 5 << 16]])
    assert np.array_equal(held.rank(probes), np.searchsorted(members, probes))


def test_examples_follow_the_rules_and_restore_the_text(spark, folder):
    rows = _rows(spark, folder)
    got = collections.Counter(tuple(r) for r in queries.fill_in_middle_examples(spark, folder).collect())
    want = collections.Counter()
    for key, text, _ in rows:
        text = text or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
        draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted(d % (len(tokens) + 1) for d in draws[:2])
        prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
        form, output, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            form, output, sizes = "plain", text, (None, None)
        elif draws[3] % 100 < 20:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        want[(key, len(tokens), form, *sizes, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text)))] += 1
    assert got == want
    assert {row[2] for row in got} == {"psm", "spm", "plain"}


def test_examples_keep_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    made = fill_in_middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "lang", "source", "n_chars", "part", "n_tokens", "form", "prefix_chars", "middle_chars", "output"]
    assert made.where("output = 'old'").count() == 0


def test_audit_matches_filtering_in_every_order(spark, folder):
    rows = _rows(spark, folder)
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic")).collect()}
    docs = []
    for key, text, source in rows:
        text, found = text or "", words(text)
        fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows)}
        label = labels.get(key)
        docs.append((source or "", {f for f, failed in fails.items() if failed},
                     label is not None and label.quality == 1, label is not None and label.toxic == 1))
    want, removed_by = {}, collections.Counter()
    for part in {d[0] for d in docs}:
        for order in itertools.permutations("ABCDE"):
            left = here = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed_by[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in d[1] for d in here) - len(gone), sum(d[1] == {name} for d in here),
                    sum(d[2] for d in gone), sum(d[3] for d in gone))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_blocks_round_trip_in_both_units():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1003, dtype=np.uint32)
    for unit in ("byte", "bit"):
        planes = token_files.pack_block(ids, unit)
        assert len(planes) == {"byte": 4, "bit": 32}[unit]
        assert np.array_equal(token_files.unpack_block(planes, len(ids)), ids)


@pytest.mark.parametrize("sizes", [{}, {"chunk_ids": 500, "block_ids": 64, "unit": "bit"}])
def test_token_files_hold_every_document_in_order(spark, folder, tmp_path, sizes):
    definition = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(definition)
    want, start = [], 0
    for key, text, _ in sorted(_rows(spark, folder), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_file(spark, spark.read.parquet(f"{folder}/documents.parquet"), str(tmp_path / "ids"), definition, 2, **sizes)
    got = token_files.read_token_file(spark, str(tmp_path / "ids")).collect()
    assert sorted(((*r[:3], bytes(r[3])) for r in got), key=lambda r: r[1]) == want
    checked = queries.token_id_checksums(spark, folder).collect()
    assert sorted(tuple(r) for r in checked if r[0] is not None) == sorted((*w[:3], zlib.crc32(w[3])) for w in want if w[0] is not None)


def test_words_encoded_apart_give_the_ids_of_the_whole_text():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = _texts()
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for encoder in (token_files.WordEncoder(tokenizer), token_files.WordEncoder(tokenizer, limit=3)):
        for _ in range(2):  # the second time with words it knows
            got = [ids[a:b].tolist() for ids, counts in encoder.encode(pa.array(texts), 2)
                   for a, b in itertools.pairwise(np.cumsum([0, *counts]).tolist())]
            assert got == want


def test_empty_tables_give_no_rows(spark, empty_folder):
    for query in (queries.fill_in_middle_examples, queries.filter_interactions, queries.token_id_checksums):
        assert query(spark, empty_folder).count() == 0
