"""License scan: find license notices in texts by voting along offset diagonals.

Every run of three words of every text is hashed and joined in Spark to the places where the same
run stands in a license template.  A hit votes for the diagonal *place in text - place
in template*: a notice that was copied whole puts all its votes on one diagonal, a
notice with a few words added or left out spreads them over neighbouring ones, which
are merged.  A merged span counts when enough different places of its template stand in it, so
that one repeated phrase never makes a notice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb

WORDS = 3

#: Short phrases that name a license wherever their words stand in a row.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices as their licenses ask authors to write them.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                 "License at"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]


def template_positions(spark, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each place of each template: hash of the words there, template, its size and label."""
    named = [(label, text, True) for label, text in phrases.items()] + [(label, text, False) for label, text in notices]
    rows = []
    for number, ((label, _, phrase), hashes) in enumerate(zip(named, tb.hash_words([t for _, t, _ in named], WORDS))):
        if not len(hashes):
            raise ValueError(f"a template needs {WORDS} words or more: {label}")
        rows += [(int(h), number, place, len(hashes), label, phrase) for place, h in enumerate(hashes.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, place int, size int, label string, phrase boolean")


def _grams(batches):
    """For each text a row with its id and number of words, and a row for each run of words."""
    for batch in batches:
        for block in tb.text_blocks(batch.column("text")):
            found = tb.words(block, tb.ALNUM)
            grams, first = tb.sequence_hashes(found, WORDS)
            text = np.searchsorted(found.offsets, first, "right") - 1
            own = len(block)
            keys = batch.column("row_key").to_numpy()[block.rows]
            ids = batch.column("doc_id")[block.rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[keys, keys[text]]),
                 pa.concat_arrays([ids, pa.nulls(len(first), ids.type)]),
                 pa.array(np.r_[found.counts(), first - found.offsets[text]]),
                 pa.concat_arrays([pa.nulls(own, pa.int64()), pa.array(grams.view(np.int64))])],
                ["row_key", "doc_id", "at", "gram"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  min_cover: float = 0.8, drift: int = 5) -> DataFrame:
    """License phrases and notices in every text of ``docs`` (columns ``doc_id`` and ``text``).

    One row for each input row: ``doc_id``; ``n_words``; ``n_base``, the places of phrases; ``first_word`` and
    ``last_word``, the smallest and largest of them, counted in words from 0 (null without one); ``base_labels``, the
    labels of the phrases; ``labels``, those and the labels of notices of which at least ``min_cover`` of all different word
    runs stand on diagonals at most ``drift`` apart; ``score``, the best cover of any template, 0 without
    a hit.  A null text counts as an empty one.  Repeated rows and null ids give a row each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    templates = template_positions(spark, phrases, notices)
    # The row key keeps repeated rows apart; each text's rows all come from one task.
    grams = (docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text")
             .mapInArrow(_grams, f"row_key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, at long, gram long"))
    hits = (grams.join(F.broadcast(templates), "gram", "left")
            .where("gram IS NULL OR template IS NOT NULL")
            .repartition("row_key"))
    diagonals = (hits.groupBy("row_key", "template", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.max("doc_id").alias("doc_id"), F.max("at").alias("last"), F.count("gram").alias("votes"), F.collect_set("place").alias("places"), F.first("size").alias("size"),
                      F.first("label").alias("label"), F.first("phrase").alias("phrase")))
    # A diagonal joins the span before it when it is a few words off.
    in_order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    spans = (diagonals
             .withColumn("apart", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > drift, F.lit(True)))
             .withColumn("span", F.sum(F.col("apart").cast("int")).over(in_order))
             .select("*", F.explode_outer("places").alias("place"))
             .withColumn("whole", (F.col("votes") == F.col("size")) & (F.col("place") == 0))
             .groupBy("row_key", "template", "span")
             .agg(F.max("doc_id").alias("doc_id"),
                  F.max(F.when(F.col("template").isNull(), F.col("last"))).alias("n_words"),
                  F.when(F.first("template").isNotNull(), F.size(F.collect_set("place")) / F.first("size")).alias("cover"),
                  F.count(F.when(F.col("whole"), 1)).alias("whole"),
                  F.min(F.when(F.col("whole"), F.col("diagonal"))).alias("first"),
                  F.max(F.when(F.col("whole"), F.col("diagonal"))).alias("last"),
                  F.first("label").alias("label"), F.first("phrase").alias("phrase")))
    named = F.col("phrase") & (F.col("whole") > 0)
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return spans.groupBy("row_key").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(named, F.col("whole"))), F.lit(0)).alias("n_base"),
        F.min(F.when(named, F.col("first"))).alias("first_word"),
        F.max(F.when(named, F.col("last"))).alias("last_word"),
        joined(F.when(named, F.col("label"))).alias("base_labels"),
        joined(F.when(named | (~F.col("phrase") & (F.col("cover") >= min_cover)), F.col("label"))).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row_key")
