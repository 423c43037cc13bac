"""Licence texts in documents, found by diagonal voting.

All word k-gram hashes of all documents are joined with the positions of the
same k-grams in the licence templates. A hit at word p of a document and
word q of a template votes for the diagonal p - q. A licence copied word for
word puts all its votes on one diagonal; inserted or missing words shift the
rest to a neighbouring one, so neighbouring diagonals are merged before the
span's share of the template is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.columns import gram_hashes, plain_words


@dataclass(frozen=True)
class Template:
    """A licence notice (``gram`` words make a k-gram), or with ``exact`` a phrase whose words must stand in a row."""

    label: str
    text: str
    gram: int = 4
    exact: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", 2, True),
    Template("apache", "apache license", 2, True),
    Template("cc-by", "cc by", 2, True),
    Template("mit", "mit license", 2, True),
)
# Opening or granting sentences of common licences, as their publishers word them.
NOTICES = (
    Template("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                     "GNU Affero General Public License as published by the Free Software Foundation"),
    Template("apache", "Unless required by applicable law or agreed to in writing, software distributed under the "
                       "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                       "either express or implied."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                    "fee is hereby granted, provided that the above copyright notice and this permission notice "
                    "appear in all copies."),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files (the \"Software\"), to deal in the Software without "
                    "restriction"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("unlicense", "This is free and unencumbered software released into the public domain."),
)
TEMPLATES = PHRASES + NOTICES


def spans(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, slack: int = 3,
          percent: int = 75) -> DataFrame:
    """doc_id, template (its place in ``templates``), label, exact, first_word, last_word and share.

    A phrase gives a row per place where its words stand in a row. A notice
    gives a row per place that holds ``percent`` per cent of its k-grams on
    diagonals at most ``slack`` apart. Words count from 0. The templates are
    arguments of the job, not data: a few thousand k-grams, sent to all tasks.
    Null and empty texts have no spans; rows with equal doc_ids count as one
    document, and a null doc_id is an id like any other.
    """
    spark = docs.sparkSession
    widths = sorted({t.gram for t in templates})
    masks = tuple("1" * width for width in widths)
    listed = spark.createDataFrame(
        [(no, t.label, t.exact, t.gram, t.text) for no, t in enumerate(templates)],
        "template int, label string, exact boolean, width int, text string").withColumn("words", plain_words("text"))
    known = gram_hashes(listed, masks, "template", "label", "exact", "width", "words").where(F.expr(
        " OR ".join(f"width = {w} AND gram = xxhash64({no}, {', '.join(f'get(hashes, at + {k})' for k in range(w))})"
                    for no, w in enumerate(widths)))).select(
        "template", "label", "exact", "width", "gram", F.col("at").alias("template_at"),
        F.expr("size(words) - width + 1").alias("grams"))

    texts = docs.select("doc_id", plain_words("text").alias("words"))
    hits = gram_hashes(texts, masks, "doc_id").drop("hashes").join(F.broadcast(known), "gram")
    lines = hits.groupBy("doc_id", "template", "label", "exact", "grams", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.countDistinct("template_at").alias("votes"), F.min("at").alias("first_word"),
        F.max(F.expr("at + width - 1")).alias("last_word"))
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(by_diagonal) > slack)
    merged = lines.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(by_diagonal))
    found = merged.groupBy("doc_id", "template", "label", "exact", "grams", "run").agg(
        F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    return found.where(F.expr(f"IF(exact, votes = grams, 100 * votes >= {percent} * grams)")).select(
        "doc_id", "template", "label", "exact", "first_word", "last_word",
        F.least(F.lit(1.0), F.col("votes") / F.col("grams")).alias("share"))
