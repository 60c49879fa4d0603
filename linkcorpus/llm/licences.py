"""Find licence statements with a trained paragraph classifier and the licences' own texts.

A logistic regression on single words and word pairs tells whether a paragraph
states a licence. It learns from the licences' texts and notices, from statements
written out from their names, and from paragraphs that state no licence; the bar
is set on the latter. The families of a statement are those it names. One that
names none is compared with each family's texts by the runs of words they share.
Version numbers don't matter. All steps are Spark's own DataFrame and ML functions.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names by which statements call the licences of each family. A longer name counts before one within it.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache": ["Apache License", "Apache Software License", "Licensed under Apache"],
    "BSD": ["BSD License"],
    "CC-BY": ["Creative Commons Attribution", "Creative Commons BY", "CC BY", "creativecommons.org/licenses/by"],
    "CC-BY-NC": [
        "Creative Commons Attribution NonCommercial",
        "Creative Commons Attribution Non-Commercial",
        "Creative Commons BY-NC",
        "CC BY-NC",
        "CC BY-NC-SA",
        "creativecommons.org/licenses/by-nc",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution NoDerivatives",
        "Creative Commons Attribution NoDerivs",
        "Creative Commons BY-ND",
        "CC BY-ND",
        "creativecommons.org/licenses/by-nd",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution ShareAlike",
        "Creative Commons Attribution Share Alike",
        "Creative Commons BY-SA",
        "CC BY-SA",
        "creativecommons.org/licenses/by-sa",
    ],
    "CC0": ["Creative Commons Zero", "CC0", "creativecommons.org/publicdomain/zero"],
    "GPL": ["GNU General Public License", "General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC License", "Identifier: ISC"],
    "LGPL": [
        "GNU Lesser General Public License",
        "Lesser General Public License",
        "GNU Library General Public License",
        "Library General Public License",
        "GNU LGPL",
        "LGPL",
    ],
    "MIT": ["MIT License", "Identifier: MIT", "under MIT", "under the MIT", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL"],
}
_AS_IS = """
    IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
    OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the {1} as published by the Free Software
    Foundation, either version 3 of the License, or (at your option) any later version. This {0} is distributed in the hope that it will
    be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the {1} for more details. You should have received a copy of the {1} along with this {0}. If not, see https://www.gnu.org/licenses/."""
# Texts and notices of the licences.
TEXTS = {
    "AGPL": _GNU.format("program", "GNU Affero General Public License"),
    "Apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the
        License.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
        ARE DISCLAIMED."""
    + _AS_IS,
    "CC0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. The
        person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the
        work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law. You can copy,
        modify, distribute and perform the work, even for commercial purposes, all without asking permission.""",
    "GPL": _GNU.format("program", "GNU General Public License"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
        AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
        NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
        RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL": _GNU.format("library", "GNU Lesser General Public License"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
        to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
        OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
STATEMENTS = [
    "Licensed under the {}.",
    "Released under {}.",
    "This work is licensed under the {}, version 3.",
    "This software is distributed under the terms of the {}.",
    "Available under the {}, Version 2.0.",
    "You may use this file under the {}. See the license for details.",
    "SPDX-License-Identifier: {}",
    "Copyright the authors. This project is made available under a {} license.",
    "Permission to copy and modify is granted under the {}.",
    "License: {}",
    "Licensed under {}.",
]
OTHERS = [
    "You need a driving licence to rent a car.",
    "All rights reserved. Copyright by the publisher.",
    "The license fee is due every year in March.",
    "He was licensed as a doctor in 1998.",
    "Permission was granted by the city council to build a new school.",
    "This product comes with a warranty of two years.",
    "Her poetic licence with the public was general knowledge.",
    "The software licence agreement must be signed before the version is installed.",
    "A copy of the license plate was sent to the police.",
    "The GNU General Public License was written by Richard Stallman in 1989.",
    "Lawyers compared the MIT License with the Apache License in a long article.",
]
# Every name has one of these marks, and so has every line of a licence's text.
MARKS = (
    r"(?i)licen[sc]|copyright|permi[st]|spdx|gpl|\bcc\W?(?:by|0)|creative\W?commons|\bmpl|mozilla|apache|\bbsd|(?-i:\b(?:MIT|ISC)\b)"
    r"|software|warrant|distribut|merchantab|liab|damages|\bgnu\b|contributors|negligence|profits|tort(?:ious)?\b|following (?:conditions|disclaimer)"
    r"|public domain|dedicated the work|waiv|this deed|in connection with|neighbou?ring rights"
)
# Rewritten before words are cut: short names that are words elsewhere (when written as names), British spelling, versions.
REWRITTEN = [
    (r"\b(MIT\b|ISC\b|BSD\b|[Aa]pache(?=[ -]?v?[0-9]))(?!\W+(?:[Ss]oftware )?[Ll]icen)", "$1 license "),
    (r"(?i)licenc", "licens"),
    (r"(?i)\b([al]?gpl|mpl|apache|bsd|)v?[0-9][0-9.]*\b", "$1 "),
]
# Words in a run that a paragraph and a licence's text are compared by, and how many runs make a full match.
RUN, FULL = 4, 8
PIECE = 12
# Paragraphs are rated in stretches of so many words, each overlapping the next by half.
STRETCH = 64
# Stands before and after a paragraph's words. A name counts only with its neighbours, as the end of a stretch may cut a longer name.
EDGE = "."


def _words(text: Column) -> Column:
    for pattern, by in REWRITTEN:
        text = F.regexp_replace(text, pattern, by)
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _plain_words(text: str) -> list[str]:
    """The same words of one of the texts above."""
    for pattern, by in REWRITTEN:
        text = re.sub(pattern, by.replace("$", "\\"), text)
    return re.findall("[a-z0-9]+", text.lower())


def _terms(words: Column) -> Column:
    """Words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: F.instr(p, " ") > 0))


def _pieces(text: str) -> list[str]:
    """A text whole and in overlapping pieces, as broken lines hold it."""
    words = text.split()
    return [text, *[" ".join(words[n : n + PIECE]) for n in range(0, len(words) - PIECE // 2, PIECE // 2)]]


def train(paragraphs: DataFrame, sample: int = 1000):
    """Fit the classifier: the model and the least probability of a statement.

    ``paragraphs`` has a column ``text``. At most ``sample`` of them, chosen by
    hash, serve as examples without a licence; those that may state one are left out.
    """
    spark = paragraphs.sparkSession
    known = [(s.format(n), float(k + 1)) for k, names in enumerate(NAMES.values()) for n in names for s in STATEMENTS]
    known += [(piece, float(k + 1)) for k, family in enumerate(NAMES) for piece in _pieces(TEXTS.get(family, ""))]
    own = spark.createDataFrame([*known, *[(text, 0.0) for text in OTHERS]], "text string, label double")
    drawn = paragraphs.select("text").where(~F.col("text").rlike(MARKS)).orderBy(F.xxhash64("text")).limit(sample)
    rows = own.unionByName(drawn.withColumn("label", F.lit(0.0))).withColumn("terms", _terms(_words(F.col("text"))))
    rows = spark.createDataFrame(rows.select("terms", "label").collect(), "terms array<string>, label double").coalesce(1)
    steps = [
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=1 << 18, binary=True),
        LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=25, family="multinomial"),
    ]
    model = Pipeline(stages=steps).fit(rows)
    highest = model.transform(rows.where("label = 0")).agg(F.max(_stated(F.col("probability")))).first()[0]
    return model, max(0.3, min(0.9, highest))


def _stated(probability: Column) -> Column:
    """Probability of any licence."""
    return 1 - vector_to_array(probability)[0]


def _families(words: Column, probability: Column, confirmed: float) -> Column:
    """The families that a statement names or quotes: ``array<struct<licence, named>>``.

    Without a name it is the family whose text shares the most runs of words,
    the likelier one if several share as many.
    """
    family_of = {" ".join(_plain_words(name)): family for family, names in NAMES.items() for name in names}
    pattern = r"(?<=\S )(?:" + "|".join(sorted(family_of, key=len, reverse=True)) + r")(?= \S+ \S)"
    lookup = F.create_map(*[F.lit(x) for pair in family_of.items() for x in pair])
    names = F.array_distinct(F.transform(F.regexp_extract_all(F.array_join(words, " "), F.lit(pattern), F.lit(0)), lambda n: lookup[n]))
    words = F.filter(words, lambda w: w != EDGE)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - RUN + 1))
    runs = F.array_distinct(F.transform(starts, lambda n: F.array_join(F.slice(words, n, RUN), " ")))
    likely = vector_to_array(probability)
    quoted = []
    for k, family in enumerate(NAMES):
        own = _plain_words(TEXTS.get(family, ""))
        known = sorted({" ".join(own[n : n + RUN]) for n in range(len(own) - RUN + 1)})
        if known:
            shared = F.size(F.array_intersect(runs, F.array(*map(F.lit, known))))
            share = F.least(F.lit(1.0), shared / F.greatest(F.lit(RUN), F.least(F.lit(FULL), F.size(runs))))
            quoted.append(F.struct(share.alias("named"), likely[k + 1].alias("p"), F.lit(family).alias("licence")))
    best = F.filter(F.array(F.array_max(F.array(*quoted))), lambda q: q["named"] >= confirmed)
    pair = lambda licence, named: F.struct(licence.alias("licence"), named.alias("named"))
    return F.when(F.size(names) > 0, F.transform(names, lambda n: pair(n, F.lit(1.0)))).otherwise(
        F.transform(best, lambda q: pair(q["licence"], q["named"]))
    )


def _stretches(words: Column) -> Column:
    """Overlapping stretches that cover all words and the edges around them."""
    words = F.concat(F.array(F.lit(EDGE)), words, F.array(F.lit(EDGE), F.lit(EDGE)))
    half = STRETCH // 2
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - half), F.lit(half))
    return F.transform(starts, lambda n: F.slice(words, n, STRETCH))


def find_licences(docs: DataFrame, confirmed: float = 0.75) -> DataFrame:
    """Licence statements in every whole text: ``doc_id, paragraph, licence, probability, named, text``.

    One row per paragraph (a line, counted from 0) and known licence that it
    states. ``probability`` is that of a statement. ``named`` is 1 if the licence's
    name stands in it, else how well it matches the licence's text, at least
    ``confirmed``. Null and empty texts have no paragraphs, repeated rows give
    repeated results, and further columns are not read.
    """
    model, least = train(docs.select(F.explode(F.split("text", "\n")).alias("text")))
    marked = docs.where(F.col("text").rlike(MARKS)).withColumn("row", F.monotonically_increasing_id())
    lines = marked.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where(F.col("text").rlike(MARKS))
    rows = lines.withColumn("words", F.explode(_stretches(_words(F.col("text")))))
    found = model.transform(rows.withColumn("terms", _terms(F.col("words")))).where(_stated(F.col("probability")) > least)
    families = _families(F.col("words"), F.col("probability"), confirmed)
    stated = found.select("row", "doc_id", "paragraph", "text", F.explode(families).alias("f"), _stated(F.col("probability")).alias("p"))
    best = F.max(F.struct("f.named", "p")).alias("best")
    return (
        stated.groupBy("row", "doc_id", "paragraph", F.col("f.licence").alias("licence"))
        .agg(best, F.first("text").alias("text"))
        .select("doc_id", "paragraph", "licence", F.col("best.p").alias("probability"), "best.named", "text")
    )
