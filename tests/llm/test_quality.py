"""Quality measures against a plain per-text version."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from isobar.llm import quality


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_the_plain_version(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    odd = [(-1, "a b c d e " * 9), (-2, "one two three four five six one two three four five"), (-3, ""), (-4, None),
           (-5, " \n\t\x0b \n"), (-6, "é<|>é\x85é \xa0 x\n" * 3), (-7, "w " * 30_000), (-7, "w " * 30_000)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("measures", quality.F.lit(1))
    for row in quality.quality_measures(docs.drop("measures")).collect():
        assert tuple(row.measures)[:6] == measured(row.text), row.doc_id
        assert not (row.measures.base_failed and row.measures.kept)
    assert quality.keep_clean(docs).columns == docs.columns
    assert quality.keep_clean(docs.limit(0)).count() == 0


def test_lines_are_judged_before_the_document(spark):
    prose = "The storm reached the coast at noon and moved inland until the evening."
    menu = "Home | News | Sport | Weather | Travel | Culture | Letters"
    # made-up texts: prose with one bad line stays, one that is mostly bad lines goes
    rows = [(1, f"{prose}\n{prose[::-1]}\n{menu}"), (2, f"{prose}\n{menu} | A\n{menu} | B\n{menu} | C"),
            (3, prose), (4, "BUY NOW!! " * 3 + "CHEAP!! GOOD!! FAST!! BEST!! NEW!! WOW!!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in quality.keep_clean(docs).collect()}
    assert kept == {1: f"{prose}\n{prose[::-1]}", 3: prose}


def test_only_failing_lines_are_taken_out(spark):
    prose = "The storm reached the coast at noon and moved inland until the evening."
    text = f"\n{prose}\n \nAll rights reserved.\n{prose.upper()}\n\n"
    docs = spark.createDataFrame([(text, 7, len(text))], "text string, doc_id long, n_chars int")
    row = corpus_pipeline.quality_rules(spark, docs, "").first()
    clean = text.replace("All rights reserved.\n", "")
    assert tuple(row) == (clean, 7, len(clean))


def test_long_lines_are_judged_by_the_same_measure(spark):
    rng = random.Random(4)
    prose = " ".join(f"word{int(rng.paretovariate(0.8)) % 3_000}" for _ in range(30_000))
    notice = "Visitors asked the museum how its privacy policy came about, and the director explained at length " * 2
    # made-up lines: long running text, a passing mention of a phrase, and true repetition and boilerplate
    rows = [(1, prose), (2, notice), (3, "buy this cheap watch now " * 3_000), (4, "now or never " * 8),
            (5, "This work is licensed under the GNU General Public License, version 3.")]
    lines = spark.createDataFrame(rows, "id long, line string")
    assert 3 * len(set(prose.split())) < 30_000
    assert sorted(r.id for r in lines.where(quality.line_fails(quality.F.col("line"))).collect()) == [3, 4, 5]
    # within a lambda function, as the measures use it
    inner = quality.F.size(quality.F.filter(quality.F.array("line"), quality.line_fails)) == 1
    assert sorted(r.id for r in lines.where(inner).collect()) == [3, 4, 5]


def test_clean_documents_stay_and_junk_goes(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 0")
    judged = quality.quality_measures(docs).join(labels, "doc_id").where("not measures.base_failed")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(
        quality.F.avg(quality.F.col("measures.kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.3
