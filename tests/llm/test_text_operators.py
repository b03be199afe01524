"""Each operator against a brute-force version, on small texts made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from coursecast.llm import contamination, language, language_model, near_duplicates, packing, personal_data
from coursecast.llm import quality_model, queries, repetition, sharding, toxicity
from coursecast.llm.elias_fano import EliasFano

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, shard string"
ODD_TEXTS = [None, "", " \n\t ", "a", "12 34 !?", "ÀÉ ß", "same words again", "same words again", "x" * 5000, "la la la la " * 400]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(rng, letters, sizes):
    return None if rng.random() < 0.05 else "".join(rng.choice(letters) for _ in range(rng.choice(sizes)))


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, repeated texts, and columns named like results."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", None, "old", "old") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (None, "no key here", None, None, None, None, None)], SCHEMA)


def test_language_by_brute_force_parsing_and_held_out_texts():
    rng = random.Random(1)
    stems = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ber"], "cc": ["ion", "eau", "tre"]}

    def text(name):
        return " ".join("".join(rng.choice(stems[name]) for _ in range(rng.randint(1, 4))) for _ in range(30))

    model = language.LanguageModel.fit({name: (text(name) * 3).encode() for name in stems})
    truth = [rng.choice(list(stems)) for _ in range(60)]
    assert model.predict(pa.array([text(t) for t in truth]))["lang_pred"].tolist() == truth

    sample, query = "abracadabra banana", "bandana abrac"
    small = language.LanguageModel.fit({"x": sample.encode()})
    phrases, at = 0, 0
    while at < len(query):
        size = max((n for n in range(1, len(query) - at + 1) if query[at:at + n] in sample), default=1)
        at, phrases = at + size, phrases + 1
    symbols, bounds = language.fold(np.frombuffer(query.encode(), np.uint8), np.array([0, len(query)]))
    assert small.phrases(small.codes[symbols], bounds)[0, 0] == phrases


def test_language_of_odd_rows(spark, odd):
    model = language.LanguageModel.fit({"en": b"some words of text", "de": "ein paar Wörter".encode()})
    found = language.identify_languages(spark, odd, model).toPandas()
    assert len(found) == odd.count() and list(found["lang_pred"][:3]) == ["und"] * 3 and found["lang_pred"][4] == "und"
    assert found["score"].between(0, 1).all() and found["lang_pred"][5] != "und"
    assert language.identify_languages(spark, odd.limit(0), model).count() == 0


def test_languages_with_long_texts_only_are_learned(spark):
    texts = {"en": "the quick words of this text and that one ", "xx": "zorga blint vemu krast ploni "}
    rows = [(k, texts["en"] * 3, "en") for k in range(20)] + [(20 + k, texts["xx"] * (400 + k), "xx") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs)
    found = language.identify_languages(spark, docs, model)
    assert model.names == ["en", "xx"]
    assert {(r.doc_id < 20, r.lang_pred) for r in found.collect()} == {(True, "en"), (False, "xx")}


def test_no_labelled_text_means_no_language(spark, odd):
    for docs in (odd.limit(0), odd.withColumn("lang", F.lit(None).cast("string"))):
        found = language.identify_languages(spark, docs, language.fit_languages(docs)).toPandas()
        assert len(found) == docs.count() and set(found["lang_pred"]) <= {"und"}


def brute_identifiers(text):
    found = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), m.end(), "card"))
    found += [(m.start(), m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(2)
    for _ in range(40_000):
        text = "".join(rng.choice("1234567890..--  ++@@ab(é") for _ in range(rng.randint(0, 40)))
        assert personal_data.plain_identifiers(text) == brute_identifiers(text)


@pytest.mark.parametrize(("text", "hidden"), [  # invented addresses and numbers
    ("mail john at example dot com now", "john at example dot com"), ("to a [at] b.com!", "a [at] b.com"),
    ("jоhn@exаmple.com", "jоhn@exаmple.com"), ("4​111 1111 1111 1111", "4​111 1111 1111 1111"),
    ("plus one two one two five five five one two three", "plus one two one two five five five one two three"),
    ("plus 1 415 555 0100", "plus 1 415 555 0100"), ("+1 415 five five 5 0100", "+1 415 five five 5 0100"),
    ("4111 1111 1111 one one one one", "4111 1111 1111 one one one one"), ("jane ( @ ) example.com", "jane ( @ ) example.com")])
def test_disguised_identifiers_map_back(text, hidden):
    plain, disguised = personal_data.find_identifiers(text)
    assert plain == [] and [text[a:b] for a, b, _ in disguised] == [hidden]
    assert hidden not in personal_data.mask(text, disguised)


def test_prose_has_no_disguised_identifiers():
    assert personal_data.find_identifiers("look at the dot on one or two of them, three at most") == ([], [])
    assert personal_data.find_identifiers("fıve ſix one" + " " * 100_000 + "two") == ([], [])


def test_masking_keeps_columns_and_nulls(odd):
    masked = personal_data.mask_personal_data(odd)
    assert masked.columns == odd.columns and masked.toPandas().equals(odd.toPandas())
    assert personal_data.report_personal_data(odd).where("spans = ''").count() == odd.count()


def test_likelihoods_match_plain_counting(spark, odd):
    rng = random.Random(3)
    texts = [made_up(rng, ["a ", "b ", "C ", "dd ", "é\n"], [0, 1, 9, 40]) for _ in range(60)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, i % 4 != 0) for i, t in enumerate(texts)], "doc_id bigint, text string, teaches boolean")
    found = language_model.score_texts(spark, docs, "teaches", ["doc_id"]).toPandas().set_index("doc_id")
    tokens = [[*words(lower(t)), None] for t in texts]
    single = collections.Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    pairs = collections.Counter(p for i, t in enumerate(tokens) if i % 4 for p in zip([None, *t], t))
    total, kinds = sum(single.values()), len(single)
    for i, own in enumerate(tokens):
        p = {w: (single[w] + 0.1) / (total + 0.1 * (kinds + 1)) for w in own}
        row = found.loc[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(single[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10(p[w]) for w in own))
        smoothed = sum(math.log10((pairs[a, b] + 8 * p[b]) / (single[a] + 8)) for a, b in zip([None, *own], own))
        assert row["score"] == pytest.approx(smoothed, abs=0.0025 * len(own))  # counts are quantised to 1 %
    assert language_model.score_texts(spark, docs.limit(0), "teaches", ["doc_id"]).count() == 0


def test_likelihoods_do_not_depend_on_how_lists_travel(spark, monkeypatch):
    rng = random.Random(11)
    texts = [made_up(rng, [f"w{k} " for k in range(40)], [0, 5, 60]) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i % 4 != 0) for i, t in enumerate(texts)], "doc_id bigint, text string, teaches boolean").repartition(9)
    size = sum(len(t or "") for t in texts)

    def scores():
        return sorted(tuple(r) for r in language_model.score_texts(spark, docs, "teaches", ["doc_id"]).collect())

    direct = scores()
    monkeypatch.setattr(language_model, "SHARD_BYTES", size // 20)
    for fanout in (256, 5, 3):  # one, two and three levels
        monkeypatch.setattr(language_model, "FANOUT", fanout)
        for a, b in zip(direct, scores(), strict=True):
            assert a == pytest.approx(b)


def test_elias_fano_round_trip_and_successors():
    rng = np.random.default_rng(0)
    for size, top in ((0, 9), (1, 9), (5, 2), (70_000, 10**6), (70_000, 2**63)):
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        coded = EliasFano(values)
        queries = np.sort(np.concatenate([values[::3], rng.integers(0, top, 99, dtype=np.uint64)]))
        place, equal = coded.successors(queries)
        assert (coded.all() == values).all() and (place == np.searchsorted(values, queries)).all()
        assert (equal == np.isin(queries, values)).all()


def test_repetition_matches_windows_and_lines():
    rng = random.Random(4)
    texts = [made_up(rng, ["a", "b ", "é ", "\n", "#", "aa ", "b\n"], [0, 1, 5, 60, 300]) for _ in range(600)] + ODD_TEXTS
    found = repetition.measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        own, seen, lines = words(text), set(), 0
        windows = collections.Counter(tuple(own[k:k + 5]) for k in range(len(own) - 4))
        hit = {k + j for k in range(len(own) - 4) if windows[tuple(own[k:k + 5])] > 1 for j in range(5)}
        for line in (text or "").split("\n"):
            lines += bool(words(line)) and line in seen
            seen.add(line)
        expected = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(hit))
        assert tuple(int(found[k][i]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found["base_failed"][i] == (len(own) < 10 or 100 * len(hit) > 20 * len(own))


def test_both_repetition_limits_reject_texts_that_are_not_yet_failures():
    def fresh(n, name):
        return [f"{name}{k}" for k in range(n)]

    twice = fresh(7, "again")
    texts = [fresh(100, "w"), [*twice, *fresh(86, "w"), *twice],  # 14 % repeated
             [*twice, *fresh(90, "w"), *twice, *fresh(46, "v")], [*twice, *fresh(200, "w"), *twice], [*fresh(6, "x"), *fresh(88, "w"), *fresh(6, "x")]]
    found = repetition.measure(pa.array([" ".join(t) for t in texts]))
    assert not found["base_failed"].any()
    assert found["kept"].tolist() == [True, False, True, True, False]
    assert repetition.measure(pa.array([" ".join(texts[4])]), max_covered=0.2)["kept"].tolist() == [False]  # one passage of 6 %


def test_shards_are_even_gapless_and_rebalanced_with_few_moves(spark, odd, tmp_path):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 900)) for i in range(3000)], "doc_id bigint, text string")
    for rows, shards in ((docs, 8), (odd, 3), (docs.limit(0), 2)):
        records = sharding.measured_records(rows)
        loads = sharding.slot_loads(records)
        placed = sharding.new_map({s: size for s, (size, _) in loads.items()}, shards)
        found = sharding.assign_shards(spark, records, placed, loads).toPandas()
        assert len(found) == rows.count()
        assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))
        if rows is docs:
            sizes = {s: size for s, (size, _) in loads.items()}
            totals = found.groupby("shard")["size"].sum()
            assert totals.max() - totals.min() <= 0.01 * totals.mean()
            grown = sharding.rebalanced(placed, sizes, 9)
            moved = sum(sizes.get(s, 0) for s in placed if grown[s] != placed[s])
            assert moved < 1.3 * sum(sizes.values()) / 9
            sharding.store_map(spark, placed, 0, str(tmp_path / "map"))
            sharding.store_map(spark, grown, 1, str(tmp_path / "map"))
            assert sharding.load_map(spark, str(tmp_path / "map")) == (1, grown)
            assert sharding.load_map(spark, str(tmp_path / "map"), 0) == (0, placed)


def test_a_second_run_edits_the_stored_map(spark, tmp_path):
    def run(rows, shards=3):
        path = str(tmp_path / "documents.parquet")
        spark.createDataFrame(rows, "doc_id bigint, text string").write.mode("overwrite").parquet(path)
        found = queries.document_shards(spark, str(tmp_path), shards).toPandas()
        version, placed = sharding.load_map(spark, queries.output_dir(spark, "slot-map", str(tmp_path)))
        assert len(found) == len(rows) and found["shard"].tolist() == [placed[s] for s in found["virtual_slot"]]
        return version, placed

    rows = [(i, "x" * (i * 37 % 900)) for i in range(2000)]
    first = run(rows)
    assert first[0] == 0 and run(rows) == first
    version, grown = run([*rows, *((5000 + i, "y" * 5000) for i in range(40))])
    assert version == 1 and 0 < sum(grown[s] != first[1][s] for s in grown) < 500
    version, wider = run(rows, 4)
    assert version == 2 and set(wider.values()) == {0, 1, 2, 3}


def test_new_maps_fill_the_emptiest_shard_first():
    rng = random.Random(3)
    sizes = {s: rng.randrange(1000) for s in range(50)}
    loads, want = [0] * 4, {}
    for slot in sorted(range(64), key=lambda s: (-sizes.get(s, 0), s)):
        want[slot] = loads.index(min(loads))
        loads[want[slot]] += sizes.get(slot, 0)
    assert sharding.new_map(sizes, 4, slots=64) == want


def _in_fold(key, folds, held_out):
    return zlib.crc32(str(key).encode()) % folds == held_out


@pytest.mark.parametrize(("query", "folds", "held_out"), [
    (queries.document_languages, 5, 0), (queries.document_likelihoods, 10, 0), (queries.document_toxicity, 5, 0), (queries.document_quality, 4, 2)])
def test_held_out_rows_teach_nothing(spark, tmp_path, query, folds, held_out):
    rng = random.Random(7)
    stems = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ber"]}
    rows = [(k, " ".join("".join(rng.choices(stems["ab"[k % 2] * 2], k=3)) for _ in range(25)), "ab"[k % 2] * 2) for k in range(400)]

    def results(name, change):
        docs = [change(*row) if _in_fold(row[0], folds, held_out) else row for row in rows]
        spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
            str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([(k, int(lang == "aa"), int(lang == "bb")) for k, _, lang in docs], "doc_id bigint, quality int, toxic int").write.parquet(
            str(tmp_path / name / "labels.parquet"))
        return {r["doc_id"]: r for r in query(spark, str(tmp_path / name)).collect()}

    plain = results("plain", lambda *row: row)
    assert {k: r["held_out"] for k, r in plain.items()} == {k: _in_fold(k, folds, held_out) for k, _, _ in rows}
    if query is queries.document_likelihoods:  # the texts themselves teach
        changed = results("changed", lambda k, text, lang: (k, "other words " * 9, lang))
        assert all(changed[k] == r for k, r in plain.items() if not r["held_out"])
    else:
        assert results("changed", lambda k, text, lang: (k, text, "aa" if lang == "bb" else "bb")) == plain


def test_toxicity_on_held_out_texts(spark, odd):
    rng = random.Random(5)
    plain, bad = [f"word{k}" for k in range(50)], ["blurgh", "snarf", "grok"]  # invented insults
    rows = [(i, " ".join([*rng.choices(plain, k=40), *(rng.choices(bad, k=4) if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 900").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(spark, table.where("doc_id >= 900"), model).toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.97
    assert toxicity.score_toxicity(spark, odd, model).toPandas()["score"].between(0, 1).all()


def test_likelihood_ratios_match_two_language_models(spark):
    rng = random.Random(3)
    counts = {(c, w): (n := rng.randrange(1, 400), rng.randrange(n + 1) if (c + w) % 5 == 0 else n // 4) for c in range(8) for w in range(9) if (c * w) % 7 != 3}
    table = spark.createDataFrame([(*k, *v) for k, v in counts.items()], "context long, word long, texts long, toxic long")
    pairs, single = ({tuple(r[:-1]): r["ratio"] for r in found.collect()} for found in toxicity.likelihood_ratios(table))

    def total(place, value):
        found = [v for k, v in counts.items() if place is None or k[place] == value]
        return sum(n for n, _ in found), sum(t for _, t in found)

    def share(texts, toxic, expected):
        beyond = toxic - texts * expected
        error = toxicity.ERRORS * math.sqrt(texts * expected * (1 - expected))
        own = math.copysign(max(abs(beyond) - error, 0), beyond)
        return own != 0, (texts * expected + own + toxicity.ADDED * expected) / (texts + toxicity.ADDED)

    def odds(p):
        return p / (1 - p)

    prior = total(None, None)[1] / total(None, None)[0]
    assert 0 < len(pairs) < len(counts) and min(pairs.values()) < 0 < max(pairs.values())
    for (c, w), (texts, toxic) in counts.items():
        (known, of_word), (_, of_context) = share(*total(1, w), prior), share(*total(0, c), prior)
        assert single.get((w,), 0) == pytest.approx(math.log(odds(of_word) / odds(prior)) if known else 0, abs=1e-9)
        joint = odds(of_context) * odds(of_word) / odds(prior)
        known, of_pair = share(texts, toxic, joint / (1 + joint))
        assert ((c, w) in pairs) == known
        if known:
            after, left = total(0, c)[0], sum(min(n, toxicity.DISCOUNT) for k, (n, _) in counts.items() if k[0] == c)
            backoff = sum(k[1] == w for k in counts) / len(counts)
            bad, good = ((max(texts - toxicity.DISCOUNT, 0) * p / h + left * backoff * u / q) / after
                         for p, h, u, q in ((of_pair, of_context, of_word, prior), (1 - of_pair, 1 - of_context, 1 - of_word, 1 - prior)))
            assert pairs[c, w] == pytest.approx(math.log(bad / good))


def test_toxicity_without_labels_finds_none(spark, odd):
    model = toxicity.fit_toxicity(odd.select("doc_id", "text"), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r["predicted"] for r in toxicity.score_toxicity(spark, odd, model).collect()] == [0] * odd.count()


def test_expressions_of_a_few_toxic_texts_are_evidence(spark):
    rng = random.Random(11)
    names = [a + b for a in "abcdefgh" for b in "ijklmnop"]
    plain, bad = [f"word{n}" for n in names[:50]], [f"insult{n}" for n in names[:60]]  # invented insults
    rows = [(i, " ".join([*rng.choices(plain, k=40), *(rng.choices(bad, k=6) if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 450").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(spark, table.where("doc_id >= 450"), model).toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.95


def test_fingerprints_and_classes_match_all_pairs(spark, odd):
    rng = random.Random(6)
    base = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(15)]
    texts = [rng.choice(base) + rng.choice(["", " x", " Y y", " z"]) for _ in range(120)] + ODD_TEXTS

    def fingerprint(text):
        own = words(lower(text))
        grams = [" ".join(own[k:k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)

    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(spark, docs).toPandas().set_index("doc_id")
    prints, label = [fingerprint(t) for t in texts], list(range(5, len(texts) + 5))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= low < label[i]
            label[i] = min(low, label[i])
    assert [int(found.loc[i + 5, "fingerprint"], 16) for i in range(len(texts))] == prints
    assert [found.loc[i + 5, "component_id"] for i in range(len(texts))] == label
    assert near_duplicates.near_duplicate_classes(spark, odd).count() == odd.count()


def test_crowded_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 3)
    rng = random.Random(7)
    values = sorted({0x1234_5678_9ABC_DEF0 ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(80)})
    links = near_duplicates.linked_prints(spark, spark.createDataFrame([(v,) for v in values], "_print bigint"))
    parent = {v: v for v in values}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    for a, b in [tuple(r) for r in links.collect()]:
        assert (a ^ b).bit_count() and parent.setdefault(root(a), root(a)) is not None
        parent[root(a)] = root(b)
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= 2)


def test_quality_on_held_out_texts(spark, odd):
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices("abcdefg", k=5)) + ("##" if i % 4 == 0 else "") for _ in range(30)), int(i % 4 != 0))
            for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_model.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "quality"))
    found = quality_model.score_quality(spark, table.where("doc_id >= 600"), model).toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.97
    assert quality_model.score_quality(spark, odd, model).toPandas()["score"].between(0, 1).all()


def test_contamination_matches_window_search(spark, odd, monkeypatch):
    rng = random.Random(9)

    def own(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def check(texts, items, found):
        for text, row in zip(texts, found, strict=True):
            have, hit, names = own(text), set(), set()
            for name, item in items:
                size = min(13, len(own(item)))
                windows = {tuple(own(item)[k:k + size]) for k in range(len(own(item)) - size + 1)} if size else set()
                for k in range(len(have) - size + 1):
                    if tuple(have[k:k + size]) in windows:
                        hit |= set(range(k, k + size))
                        names.add(name)
            digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
            assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
                len(have), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(have))

    for size, held in ((8 << 20, 8), (60, 8), (60, 2)):  # one block, many, and many passes
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        monkeypatch.setattr(contamination, "BLOCKS_HELD", held)
        texts = [made_up(rng, ["a ", "B-", "é ", "c1\n"], [0, 1, 5, 30, 90]) for _ in range(80)] + ODD_TEXTS
        items = [(str(i), made_up(rng, ["a ", "b ", "é "], [0, 2, 13, 15, 20])) for i in range(6)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
        benchmark = spark.createDataFrame(items, "item_id string, text string")
        check(texts, items, [r.asDict() for r in contamination.find_contamination(spark, docs, benchmark).orderBy("doc_id").collect()])
        assert contamination.find_contamination(spark, odd, benchmark.limit(0)).where("contaminated").count() == 0


def test_packing_keeps_every_word_and_no_conflict(spark, odd):
    rng = random.Random(10)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(rng.choice([0, 3, 20, 70]))), rng.choice(["s1", "s2", "s3", None])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = packing.pack_documents(docs, capacity=32).toPandas()
    source = {r[0]: r[2] for r in rows}
    for _, held in found.groupby("sequence_id"):
        assert held["n_tokens"].sum() <= 32 and sorted(held["position"]) == list(range(len(held)))
        named = [source[d] for d in held["doc_id"] if source[d]]
        assert len(named) == len(set(named))
    back = found.sort_values(["doc_id", "piece"]).groupby("doc_id")["text"].agg(lambda t: " ".join(t).split())
    assert back.to_dict() == {r[0]: r[1].split() for r in rows}
    assert packing.pack_documents(odd, capacity=100).select("doc_id").distinct().count() == odd.count()
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_packing_keeps_near_copies_apart(spark, tmp_path):
    rng = random.Random(12)
    story = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300))
    copies = [c for c in (f"{story} end{k}" for k in range(200))
              if (near_duplicates.fingerprint(c) ^ near_duplicates.fingerprint(story)).bit_count() <= 2][:4]
    rows = [*enumerate([story, *copies, copies[0]]), (None, copies[1]), (7, None), (8, ""), (8, "")]
    docs = spark.createDataFrame([(i, t, f"s{n}") for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.packed_sequences(spark, str(tmp_path)).toPandas()
    assert len(copies) == 4 and len(found) == len(rows)
    assert found[found["n_tokens"] > 1].groupby("sequence_id").size().tolist() == [1] * 7
    assert found["sequence_id"].nunique() == 7


def test_best_fit_matches_a_plain_search():
    rng = random.Random(13)
    pieces = [packing.Piece(k, 0, rng.randint(1, 60), rng.choice([0, 1, 2, 4, 5])) for k in range(400)]
    bins = []
    for piece in pieces:
        fits = [b for b in bins if sum(p.size for p in b) + piece.size <= 100 and not any(p.conflicts & piece.conflicts for p in b)]
        if fits:
            min(fits, key=lambda b: (100 - sum(p.size for p in b), bins.index(b))).append(piece)
        else:
            bins.append([piece])
    assert packing.best_fit(pieces, 100) == bins


def test_best_fit_takes_the_tightest_compatible_sequence():
    pieces = [packing.Piece(k, 0, size, bits) for k, (size, bits) in enumerate([(7, 1), (6, 2), (3, 1), (3, 4), (2, 1)])]
    assert [[p.row for p in held] for held in packing.best_fit(pieces, 10)] == [[0, 3], [1, 2], [4]]
