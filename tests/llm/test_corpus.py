"""Corpus operators against plain Python over the same rows, exact round trips and held-out rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventml.llm import (language_labels, licences, mixing, packing, quality_rules, queries, sanitise,
                         simhash_codes, spot_signatures, toxicity)
from eventml.llm.common import documents, is_training_row
from eventml.llm.components import connected_components

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LABELS = "doc_id long, toxic int"


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_values_three_bits_apart_always_meet(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63, 150)
    flips = [sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in base]
    far = np.array([int(v) ^ (f - 2**64 if f >= 2**63 else f) for v, f in zip(base, flips)], np.int64)
    prints = spark.createDataFrame([(int(v),) for v in {*base.tolist(), *far.tolist()}], "print long")
    roots = dict(connected_components(simhash_codes.linked_fingerprints(prints, cell_limit=1)).collect())
    assert all(roots[a] == roots[b] for a, b in zip(base.tolist(), far.tolist()))


def test_near_duplicates_match_all_pairs(spark, small):
    rows = simhash_codes.near_duplicates(documents(spark, small)).toPandas()
    prints = rows["print"].unique()
    root = rows["print"].map(dict(zip(prints, simhash_codes._roots(prints, 3))))
    assert (rows.groupby(root)["doc_id"].transform("min") == rows["component_id"]).all()


def test_near_duplicates_of_odd_rows(few, none):
    rows = {(r.doc_id, r.component_id) for r in simhash_codes.near_duplicates(few).collect()}
    assert {(1, 1), (6, 1), (2, 2), (3, 2), (4, 2)} <= rows
    assert simhash_codes.one_of_each_group(few).count() == 4
    assert simhash_codes.near_duplicates(none).count() == 0


def plain_spans(text):
    """The same patterns by plain regular expressions."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    return found


def test_personal_spans_match_plain_patterns():
    rng = np.random.default_rng(5)
    for _ in range(3000):  # random strings of the characters that patterns are about
        text = "".join(rng.choice(list("a1.2@-5 x."), 40))
        assert [s for s in sanitise.personal_spans(text) if s[0] in ("email", "ip")] == sorted(
            plain_spans(text), key=lambda s: (s[1], s[0] != "email"))
    # made-up numbers: a card that passes the check digit, one that doesn't, and a phone number
    text = "pay 4111 1111 1111 1111 or 4111 1111 1111 1112, call +44 (0)20 7946 0958."
    assert [(k, text[a:b]) for k, a, b in sanitise.personal_spans(text)] == [
        ("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946 0958")]


def test_terms_that_give_an_entity_away_go(spark, none):
    # made up: "zorba" stands only near one address, "house" everywhere
    texts = [f"house zorba mail z@example.com number{i} {'x' * i}" for i in range(4)] + ["house and garden"] * 20
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    clean = {r.doc_id: r for r in sanitise.sanitised(docs).collect()}
    assert "zorba" not in clean[0].text and "house" in clean[0].text and "[email]" in clean[0].text
    assert clean[0].n_chars == len(clean[0].text) and clean[10].text == "house and garden"
    assert sanitise.sanitised(none).count() == 0


def test_terms_seen_once_with_an_entity_go_everywhere_in_its_text(spark):
    # made up: the name "zorba" stands beside the only mention of an address, and again far from it
    far = " ".join(["house"] * 60)
    texts = [f"zorba z@example.com {far} Zorba {far}", *["house and garden"] * 20]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    clean = {r.doc_id: r.text for r in sanitise.sanitised(docs).collect()}
    assert clean[0] == f"[name] [email] {far} [name] {far}" and clean[1] == "house and garden"
    # where every text holds the address, no word says more about it than chance
    assert sanitise.sanitised(docs.where("doc_id = 0")).first().text == texts[0].replace("z@example.com", "[email]")


def test_names_go_and_rare_ordinary_words_stay(spark):
    rng = np.random.default_rng(21)  # made-up words, a quarter of them in one text only, and names beside made-up addresses
    make = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 9))
    common, texts, names = [make() for _ in range(300)], [], {}
    for i in range(300):
        words = [make() if rng.random() < 0.25 else common[rng.integers(300)] for _ in range(60)]
        if i % 5 == 0:
            names[i] = make()
            words[30:30] = ["from", names[i].capitalize(), f"p{i}@example.com"]
        texts.append((i, " ".join(words)))
    clean = {r.doc_id: r for r in sanitise.sanitised(spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_chars", F.length("text"))).collect()}
    gone = {i: [w for w in t.split() if w not in clean[i].text.split() and "@" not in w] for i, t in texts}
    found = sum(name.capitalize() in gone[i] for i, name in names.items())
    assert found >= 0.95 * len(names) and found >= 0.95 * sum(map(len, gone.values()))


def test_mix_reaches_targets(spark, small, few, none):
    rows = mixing.mix(documents(spark, small)).toPandas()
    assert len(rows) == documents(spark, small).count() and rows["copies"].between(0, 3).all()
    by = rows.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert ((by["target"] - by["taken"]).abs() <= by["most"]).all()
    assert abs(by["target"].sum() - rows["size"].sum()) < 1
    again = mixing.mix(documents(spark, small).repartition(7)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == rows.sort_values("doc_id")["taken"].tolist()
    assert mixing.mix(few).count() == 8 and mixing.mix(none).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packing_is_gapless_and_ids_are_the_tokenizers(spark, small, few, none):
    from tokenizers import Tokenizer
    rows = packing.packed_documents(documents(spark, small), TOKENIZER).toPandas()
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum()[:-1]] and bin_["length"].sum() <= 4096
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 4096) + 1
    tokenizer, crc = Tokenizer.from_file(TOKENIZER), dict(rows[rows["piece"] == 0][["doc_id", "ids_crc32"]].values)
    for r in documents(spark, small).limit(100).collect():
        ids = [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1][:4096]
        assert crc[r.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert packing.packed_documents(few, TOKENIZER).where("piece = 0").count() == 8
    assert packing.packed_documents(none, TOKENIZER).count() == 0


def test_bound_never_exceeds_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = rng.integers(1, 101, rng.integers(1, 60))
        assert -(-sizes.sum() // 100) <= packing.least_bins(sizes, 100) <= packing.best_fit(sizes, 100)[0].max() + 1


def test_quality_counts_match_plain_python(spark, odd, few, none):
    docs = documents(spark, odd).where("doc_id IS NOT NULL")
    got = {(r.doc_id, r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.measured(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.doc_id, len(words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)) in got
    assert quality_rules.judged(few).count() == 8 and quality_rules.judged(none).count() == 0


def test_edited_texts_and_likeness(spark, odd, few):
    docs = documents(spark, odd).where("doc_id IS NOT NULL")
    rows = {r.doc_id: r for r in spot_signatures.edited_copies(docs).collect()}
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    for k, (doc, text) in enumerate(texts):
        quarter = len(text) // 4
        assert rows[doc].edited == text[:len(text) - quarter] + texts[(k + 1) % len(texts)][1][:quarter]
        assert 0 <= rows[doc].near_edited <= 1
    assert spot_signatures.edited_copies(few).count() == 8


def test_fingerprints_cover_texts_without_common_words(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:100] + [f"v{i}" for i in range(100)]), " ".join(words[:190])]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    a, b, c = (set(r.s) for r in rows.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).orderBy("doc_id").collect())
    assert len(a) > 25 and 0.1 < len(a & b) / len(a | b) < 0.7 and len(a & c) / len(a | c) > 0.8


def test_languages_of_held_out_texts(spark, small, few, none):
    docs = documents(spark, small)
    model = language_labels.fit(docs)
    found = language_labels.labelled(docs.where(~is_training_row(F.col("doc_id"))), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert language_labels.labelled(few, model).where("lang_pred = 'und'").count() == 4
    assert language_labels.labelled(few, language_labels.fit(none)).count() == 8
    signs = spark.createDataFrame([("20 \u00b0 \u20ac \u2192 5",)], "text string")
    assert [(r.lang_pred, r.score) for r in language_labels.labelled(signs, model).collect()] == [("und", 0.0)]


def test_toxicity_learns_an_expression(spark, none):
    rng = np.random.default_rng(9)  # made-up texts: toxic ones hold the invented insult "grumblefex"
    words = ["".join(rng.choice(list("aeiostnr"), 5)) for _ in range(60)]
    rows = [(i, " ".join([*rng.choice(words, 40), *["grumblefex"] * (3 * (i % 4 == 0))]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    found = toxicity.score(docs.where(~is_training_row(F.col("doc_id"))), model)
    assert found.where("(score >= 0.5) <> (toxic = 1)").count() == 0
    assert toxicity.fit(none, spark.createDataFrame([], LABELS)).score(None) < 0.5


def test_log_ratios_are_those_of_two_kneser_ney_models(spark):
    rng = np.random.default_rng(2)
    texts = [("".join(rng.choice(list("abc "), 60)), int(k % 3 == 0) if k < 12 else None) for k in range(20)]  # made up
    grams = [(g, c) for t, c in texts for g in toxicity.grams(t).tolist()]
    counts = [Counter(g for g, c in grams if c == k) for k in (1, 0)]
    rows = [(g, counts[0][g], counts[1][g]) for g in {g for g, _ in grams}]
    found = toxicity.log_ratios(spark.createDataFrame(rows, "gram long, toxic long, ordinary long")).toArrow()
    model = toxicity.ToxicityModel(toxicity.Lookup(found["key"].to_numpy(), found["ratio"].to_numpy()), np.zeros(5))

    bits, tails = toxicity.BITS, Counter(g % toxicity.CONTEXT % (1 << toxicity.BITS * (toxicity.ORDER - 1)) for g, _, _ in rows)

    def probability(gram, count, shared):
        after = {g: n for g, n in count.items() if g >> bits == gram >> bits}
        total = sum(after.values())
        if not total:
            return shared
        saved = sum(min(n, toxicity.DISCOUNT) for n in after.values())
        return max(count[gram] - toxicity.DISCOUNT, 0) / total + saved / total * shared

    for gram, _, _ in rows:
        tail = gram % (1 << bits * (toxicity.ORDER - 1))
        near = [n for t, n in tails.items() if t >> bits == tail >> bits]
        shared = (tails[tail] - toxicity.SHARED_DISCOUNT + toxicity.SHARED_DISCOUNT * len(near) / toxicity.ALPHABET) / sum(near)
        wanted = np.log(probability(gram, counts[0], shared) / probability(gram, counts[1], shared))
        assert abs(model.log_ratios(np.array([gram]))[0] - wanted) < 1e-5


def test_lookup_loses_no_key():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(0, 2**50, 5000))
    table = toxicity.Lookup(keys[::2], np.arange(len(keys[::2]), dtype=float))
    known, values = table.find(keys)
    assert known[::2].all() and not known[1::2].any() and (values[::2] == np.arange(len(keys[::2]))).all()
    assert not toxicity.Lookup(keys[:0], np.zeros(0)).find(keys)[0].any()


def test_licence_of_the_nearest_directory(spark, none):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x"), (6, "a/f.py", None),
        (3, "a/b/COPYING", "Terms\nLicensed under CC BY-NC 4.0."), (4, "d/e", None), (5, None, "")],
        "doc_id long, path string, text string")
    found = {r.doc_id: (r.licence, r.found_in) for r in licences.scan(files).collect()}
    assert found == {1: ("MIT", "a/LICENSE"), 2: ("CC-BY-NC-4.0", "a/b/COPYING"), 3: ("CC-BY-NC-4.0", "a/b/COPYING"),
                     4: (None, None), 5: (None, None), 6: ("MIT", "a/LICENSE")}
    assert licences.scan(none.withColumn("path", F.lit("x"))).count() == 0


def test_documents_inherit_from_a_source_that_is_a_licence_file(spark, tmp_path):
    rows = [(1, "Released under the MIT License.", "tool/LICENSE"), (2, "import this", "tool/src/a.py"), (3, "import that", "other/b.py"),
            (4, "Licensed under CC BY 4.0.", "site"), (5, "a page", "site"), (6, "a page", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.licence, r.found_in) for r in queries.document_licences(spark, str(tmp_path)).collect()}
    assert found == {1: ("MIT", "tool/LICENSE"), 2: ("MIT", "tool/LICENSE"), 3: (None, None), 4: ("CC-BY-4.0", "site/4"),
                     5: (None, None), 6: (None, None)}


#: Openings of usual licence files, wrapped as they are there; the holder is made up.
FILES = {
    "MIT": """MIT License

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "BSD-3-Clause": """Copyright (c) 2020, Some Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "Apache-2.0": """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.""",
    "GPL-3.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies""",
}


def test_usual_licence_files_are_recognised_and_inherited(spark, few):
    rows = [(k, f"{name}/{part}", text) for k, (name, text) in enumerate(FILES.items()) for part in ("LICENSE", "src/deep/a.py")]
    rows = [(2 * k + p.endswith("py"), p, "import this" if p.endswith("py") else text) for k, p, text in rows]
    rows += [(100, "x/a.c", "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General"
              " Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n */ int a;"),
             (101, "x/b.c", "Copyright 2020 Some Body. All rights reserved. Released under the MIT License. More text follows here."),
             (102, "x/c.c", "The software of this license office has a permission for free use of the general public.")]
    found = {r.doc_id: (r.licence, r.found_in) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    for k, name in enumerate(FILES):
        assert found[2 * k] == found[2 * k + 1] == (name, f"{name}/LICENSE")
    assert found[100] == ("GPL-3.0", "x/a.c") and found[101] == ("MIT", "x/b.c") and found[102] == (None, None)
    # very long, null and repeated texts, and columns that the operator also uses inside
    odd = few.withColumns({"path": F.lit("a/b"), "file": F.lit(1), "licence": F.lit("own")})
    assert licences.scan(odd).where("licence IS NULL").count() == 8


def test_pipeline_keeps_clean_documents(spark, small):
    import corpus_pipeline
    docs = documents(spark, small)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert kept.count() >= (0.4 if name == "source mix" else 0.8) * docs.count()
        docs = kept


def test_every_content_word_changes_the_fingerprint(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [(n, k, " ".join(["the", *words[:k], *(["other"] if k < n else []), *words[k + 1:n]])) for n in (2, 5, 8, 17, 30) for k in range(n + 1)]
    rows = spark.createDataFrame(texts, "n int, k int, text string").select("n", "k", spot_signatures.signatures(F.col("text")).alias("s"))
    for n, found in pd.DataFrame(rows.collect(), columns=["n", "k", "s"]).groupby("n"):
        assert len({tuple(s) for s in found["s"]}) == n + 1


def test_search_for_similar_signature_sets_is_complete(spark):
    rng = np.random.default_rng(7)
    base = [rng.choice(500, size, replace=False) for size in rng.integers(1, 60, 30)]
    sets = [sorted({*s.tolist()} ^ {*rng.integers(0, 500, k).tolist()}) for s in base for k in (0, 1, 3, 8)] + [[]]
    docs = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<int>")
    found = {(r.query_id, r.doc_id) for r in spot_signatures.similar_to(docs.where("doc_id % 20 = 0"), docs, 0.7).collect()}
    assert found == {(q, d) for q, a in enumerate(sets) for d, b in enumerate(sets)
                     if q % 20 == 0 and a and b and len({*a} & {*b}) >= 0.7 * len({*a} | {*b})}


def test_letters_without_spaces_are_all_read():
    text = "".join(chr(0x4E00 + i) for i in range(40))
    points, starts, ends, _ = language_labels.find_words(["ab", text])
    parts = ["".join(map(chr, points[a:b])) for a, b in zip(starts, ends)]
    assert parts[0] == "ab" and max(map(len, parts)) == 8
    assert all(any(text[i:i + 3] in p for p in parts) for i in range(38))


def test_own_columns_stay(spark, small):
    # columns that the operators also use inside keep the caller's values
    docs = documents(spark, small).limit(60)
    for name in ("key", "spans", "d", "n", "times", "row", "print"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    for kept in (sanitise.sanitised(docs), mixing.mixed(docs), simhash_codes.one_of_each_group(docs)):
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.where("key <> concat('key', doc_id) or times <> concat('times', doc_id)").count() == 0
