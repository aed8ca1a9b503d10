"""Detect license texts and notices in documents using only built-in Spark functions.

Texts are split into overlapping windows of word shingles. MinHash LSH retrieves candidate templates for each window,
and the candidates are verified by counting shared shingles.

Two steps keep a window similar enough to a template it contains for their bands to collide. First, a template is only
compared with windows of about the same length. Second, windows keep only shingles in the template vocabulary: other
shingles can't increase containment, and dropping them eliminates nearly all windows of ordinary prose early.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.license_templates import standard_templates
from pushback.llm.text_keys import text_digest
from pushback.operators.lookup import lookup
from pushback.sources.scratch import Store, materialize, workspace

SHINGLE_WORDS = 3
# Window length in strides, chosen so that any passage of up to two strides fits in a single window.
_STRIDES_PER_WINDOW = 3
_BAND_ROWS = 2


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands that keeps the miss rate at this Jaccard similarity within `miss_probability`."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**_BAND_ROWS)))


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per `shingle` and `position`. Words are lower-cased runs of letters and digits."""
    other_cols = [name for name in df.columns if name != "text"]
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    count = F.greatest(F.array_size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(
            F.slice("words", offset + 1, count).alias(f"word{offset}")
            for offset in range(SHINGLE_WORDS)
        )
    )
    # posexplode_outer stops Spark from tokenizing each text a second time to filter out texts with no words.
    exploded = df.select(*other_cols, words.alias("words")).select(
        *other_cols, F.posexplode_outer(ngrams).alias("at", "run")
    )
    shingle = F.concat_ws(
        " ", *(f"run.word{offset}" for offset in range(SHINGLE_WORDS))
    )
    return exploded.select(
        *other_cols, F.col("at").alias("position"), shingle.alias("shingle")
    )


def _explode_lsh_buckets(df: DataFrame, key: str, bands: int) -> DataFrame:
    """Explode rows with `stride` and `shingles` into one (`key`, `bucket`) row per MinHash band."""
    minhashes = (
        f"array_min(transform(hashes, hash -> xxhash64(hash, band, {row})))"
        for row in range(_BAND_ROWS)
    )
    buckets = f"transform(sequence(1, {bands}), band -> xxhash64(stride, band, {', '.join(minhashes)}))"
    hashed = df.selectExpr(
        key,
        "stride",
        "transform(array_distinct(shingles), one -> xxhash64(one)) AS hashes",
    )
    return hashed.selectExpr(key, f"explode_outer({buckets}) AS bucket")


@dataclass(frozen=True)
class _TemplateIndex:
    """Materialized lookup tables: templates by id (`number`), template ids by `bucket`, window sizes by `shingle`."""

    templates: DataFrame
    buckets: DataFrame
    vocabulary: DataFrame
    bands: int

    @classmethod
    def build(
        cls,
        templates: DataFrame,
        min_percent: int,
        miss_probability: float,
        store: Store,
    ) -> "_TemplateIndex":
        with_ids = templates.selectExpr(
            "xxhash64(license, template, text) AS number", "license", "template", "text"
        )
        shingles = _explode_shingles(with_ids.distinct()).filter("position IS NOT NULL")
        features = shingles.groupBy("number", "license", "template").agg(
            F.collect_set("shingle").alias("shingles"),
            F.expr(
                "sort_array(collect_list(struct(position, xxhash64(shingle) AS hash))).hash"
            ).alias("wording"),
            F.expr("greatest(int(pow(2, ceil(log2(count(*))) - 1)), 1)").alias(
                "stride"
            ),
        )
        features = store(
            features.selectExpr(
                "*", f"(size(shingles) * {min_percent}L + 99) div 100 AS needed"
            )
        )

        # Worst-case Jaccard similarity: a full window that shares only the required minimum of template shingles.
        min_similarity_expr = (
            f"min(needed / ({_STRIDES_PER_WINDOW} * stride + size(shingles) - needed))"
        )
        min_similarity = features.selectExpr(min_similarity_expr).first()[0]
        bands = bands_needed(min_similarity, miss_probability) if min_similarity else 1
        buckets = (
            _explode_lsh_buckets(features, "number", bands)
            .groupBy("bucket")
            .agg(F.collect_set("number").alias("ids"))
        )

        thresholds = features.groupBy("stride").agg(F.min("needed").alias("fewest"))
        postings = features.join(thresholds, "stride").select(
            F.explode("shingles").alias("shingle"), "stride", "fewest"
        )
        vocabulary = postings.groupBy("shingle").agg(
            F.collect_set(F.struct("stride", "fewest")).alias("sizes")
        )
        return cls(features.drop("stride"), store(buckets), store(vocabulary), bands)


def _find_candidate_windows(docs: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return windows with enough in-vocabulary shingles to match a template. `content` hashes stride and shingles."""
    shingles = _explode_shingles(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    )
    in_vocab = lookup(shingles, index.vocabulary, ["shingle"], "inner").selectExpr(
        "*", "inline(sizes)"
    )
    last_window = "position div stride"
    windowed = in_vocab.selectExpr(
        "*",
        f"explode(sequence(greatest({last_window} - {_STRIDES_PER_WINDOW - 1}, 0), {last_window})) AS nth",
    )
    windows = windowed.groupBy("doc_id", "text_hash", "stride", "fewest", "nth").agg(
        F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias("found")
    )
    return windows.filter("size(found) >= fewest").select(
        "doc_id",
        "stride",
        F.col("found.position").alias("positions"),
        F.col("found.shingle").alias("shingles"),
        text_digest(F.concat_ws(",", "stride", "found.shingle")).alias("content"),
    )


def _with_match_span(matches: DataFrame) -> DataFrame:
    """Add the shared shingle `hashes` and the `first` and `last` shingle indices of the matching span.

    Licenses share boilerplate, so the first shared shingle may belong to an adjacent license. The span starts at the
    candidate position that covers most of the template: its opening words, the first shared shingle, or the latest
    position that still includes all shared shingles. `misfit` ranks spans across windows by the same criteria.
    """

    def covering_length_expr(array_expr: str) -> str:
        return f"int(array_position({array_expr}, element_at(array_intersect({array_expr}, hashes), -1)))"

    column_exprs = {
        "seen": "transform(shingles, one -> xxhash64(one))",
        "hashes": "array_intersect(wording, seen)",
        "openings": "filter(sequence(1, size(seen)), at -> seen[at - 1] = hashes[0])",
        "backwards": f"reverse(slice(seen, 1, {covering_length_expr('seen')}))",
        "latest": f"size(backwards) + 1 - {covering_length_expr('backwards')}",
        "starts": "concat(openings, array(int(array_position(shingles, shared[0])), latest))",
        "fits": "transform(starts, at -> size(array_intersect(slice(seen, at, size(wording)), hashes)))",
        "first": "element_at(starts, int(array_position(fits, array_max(fits))))",
        "misfit": "struct(-array_max(fits) AS size, NOT array_contains(openings, first) AS starts_midway)",
        "last": f"first - 1 + {covering_length_expr('slice(seen, first, size(seen))')}",
    }
    for name, expression in column_exprs.items():
        matches = matches.withColumn(name, F.expr(expression))
    return matches


def _verify_candidates(windows: DataFrame, index: _TemplateIndex) -> DataFrame:
    """For each distinct window, collect the LSH candidates that meet the containment threshold, with their spans."""
    collisions = lookup(
        _explode_lsh_buckets(windows, "content", index.bands),
        index.buckets,
        ["bucket"],
        "inner",
    )
    candidates = (
        collisions.select("content", F.explode("ids").alias("number"))
        .distinct()
        .join(windows, "content")
    )
    pairs = lookup(
        candidates, index.templates.withColumnRenamed("shingles", "wanted"), ["number"]
    )
    verified = pairs.withColumn(
        "shared", F.array_intersect("shingles", "wanted")
    ).filter("size(shared) >= needed")
    match = F.struct(
        "license",
        "template",
        (F.size("shared") / F.size("wanted")).alias("containment"),
        F.size("shared").alias("n_shared"),
        "first",
        "last",
        "misfit",
        "hashes",
        "wording",
    )
    return (
        _with_match_span(verified)
        .groupBy("content")
        .agg(F.collect_list(match).alias("matches"))
    )


def _best_per_template(matches: DataFrame) -> DataFrame:
    """Keep the top match per document and template, with `is_best` false if an overlapping match supersedes it."""
    with_spans = matches.withColumns(
        {
            "start_word": F.element_at("positions", F.col("first")).cast("long"),
            "end_word": F.element_at("positions", F.col("last")).cast("long")
            + SHINGLE_WORDS,
        }
    )
    match = F.struct(
        "license",
        "template",
        "containment",
        "n_shared",
        "start_word",
        "end_word",
        "hashes",
        "wording",
    )
    sort_key = F.struct(
        -F.col("containment"), "misfit", "start_word", "end_word", "n_shared"
    )
    top_matches = with_spans.groupBy("doc_id", "license", "template").agg(
        F.min_by(match, sort_key).alias("match")
    )
    per_doc = top_matches.groupBy("doc_id").agg(F.collect_list("match").alias("rivals"))
    overlap = "rival.start_word < one.end_word AND one.start_word < rival.end_word"
    passage = (
        "slice(rival.wording, greatest(at + 1 - one.n_shared, 1), 3 * one.n_shared)"
    )
    is_contained = f"""exists(transform(rival.wording, (hash, at) -> if(hash = one.hashes[0], at, -1)),
                        at -> at >= 0 AND size(array_except(one.hashes, {passage})) = 0)"""
    is_subsumed = f"""exists(rivals, rival -> {overlap} AND rival.license != one.license
                           AND rival.n_shared > one.n_shared AND {is_contained})"""
    is_outranked = f"""exists(contenders, rival -> {overlap}
                        AND (rival.containment, rival.n_shared) > (one.containment, one.n_shared))"""
    with_candidates = per_doc.withColumn(
        "contenders", F.expr(f"filter(rivals, one -> {is_subsumed} IS NOT TRUE)")
    )
    is_best = f"array_contains(contenders, one) AND NOT {is_outranked}"
    flagged = with_candidates.selectExpr(
        "doc_id",
        f"inline(transform(rivals, one -> struct(one AS match, {is_best} AS is_best)))",
    )
    return flagged.select("doc_id", "match.*", "is_best").drop("hashes", "wording")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return one row per document and matching license template.

    A template matches if some window contains at least `min_percent` of its distinct shingles. `templates` has
    `license`, `template` and `text` columns and defaults to the standard templates. The result has `doc_id`,
    `license`, `template`, `containment` (0 to 1), `n_shared`, `start_word`, `end_word` (zero-based, end-exclusive) and
    `is_best`, which is false if an overlapping match scores higher, e.g. when two license versions differ by a digit.
    A match is subsumed if a larger overlapping match belongs to another license whose template contains all of its
    shingles in one passage, as BSD-3-Clause does for BSD-2-Clause. Subsumed matches are never best and outrank nothing.

    A qualifying passage no longer than its template always fits in one window, and the number of bands is chosen so
    that its false negative rate is at most `miss_probability`. Ties go to the earliest span. Texts and templates that
    are null or shorter than three words never match. Rows with the same id, including null, are scanned separately and
    reported together. Other columns are ignored.
    """
    if not (0 < min_percent <= 100 and 0 < miss_probability < 1):
        raise ValueError(
            "min_percent must be from 1 to 100, and miss_probability between 0 and 1"
        )
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    with workspace() as store:
        index = _TemplateIndex.build(templates, min_percent, miss_probability, store)
        windows = materialize(_find_candidate_windows(docs, index))
        # Deduplicate windows so that a license shared by many documents is sketched and verified only once.
        distinct_windows = store(
            windows.select("content", "stride", "shingles").dropDuplicates(["content"])
        )
        verified = materialize(_verify_candidates(distinct_windows, index))
    matched = lookup(
        windows.select("content", "doc_id", "positions"), verified, ["content"], "inner"
    )
    return _best_per_template(
        matched.selectExpr("doc_id", "positions", "inline(matches)")
    )
