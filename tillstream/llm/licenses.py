"""Find each file's licence, from its own notice or from the nearest licence file above it. Built-in expressions only.

Texts are read once and never shuffled: only the passages that speak of licences are kept, and each distinct passage is
compared with the templates once, however many files repeat it. Inheritance is resolved once per directory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.license_cues import build_cue_predicate, extract_quote_windows
from tillstream.llm.license_templates import PROPRIETARY, common_templates
from tillstream.llm.tables import materialize
from tillstream.llm.text import null_to_empty
from tillstream.llm.tfidf import compute_paired_similarity, compute_template_similarity
from tillstream.operators.joins import join_skewed_lookup

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying|copyright)(?:[-_][^/.]*)?(?:\.(?:txt|md|rst|lesser))?$"

# What ends a paragraph, a line without letters or digits; and what ends a line or a sentence.
_PASSAGE_SPLIT_PATTERNS = r"\n[^\p{L}\p{N}\n]*+\n", r"\n|(?<=\.) ++(?=\p{Lu})"

_DIRECTORY_KEYS = ["repository", "directory"]


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.5
) -> DataFrame:
    """One row for each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``), with its ``license``.

    The paragraphs and sentences with a cue (see ``cue_test``), anywhere in the text, are compared with the
    ``templates`` (``license``, ``text``); so is the whole of a licence file. The stretches of these passages that quote
    a template are also compared by themselves, so that no surrounding words can hide a notice. The best match of at
    least ``min_cosine`` counts, but any grant outranks "all rights reserved", and ties go to the longest quotation in a
    file, then to the first licence by name. A file without a match takes the best one of the licence files in its
    nearest directory that has any, up to the root of its repo. A licence file that matches nothing is ``NOASSERTION``,
    and hands that down: it does not let a licence from above through.

    ``origin`` is ``notice``, ``license_file`` or ``inherited``; ``cosine`` is that of the match and ``license_path``
    the file that had it. All four are null without a licence. A null text is empty, a null repo is one repo, and a file
    with a null path inherits nothing. Repeated rows stay, other columns are ignored, and no rows give no rows.
    """
    templates = common_templates(files.sparkSession) if templates is None else templates
    wordings = templates.select("license", "text").dropna().distinct()
    wordings = materialize(
        wordings.select(
            F.struct("license", F.xxhash64("text")).alias("template_id"), "text"
        )
    )
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    names = F.filter(F.split("path", "/"), lambda name: ~name.isin("", "."))
    scanned = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file_no"),
            "doc_id",
            "path",
            F.struct("repo").alias("repository"),
            F.slice(names, 1, F.greatest(F.size(names) - 1, F.lit(0))).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            _extract_passages(
                null_to_empty("text"), is_license_file, build_cue_predicate(wordings)
            ).alias("passages"),
        )
    )
    unrecognised = F.when(
        F.col("is_license_file"),
        _build_match_struct(F.lit(UNRECOGNISED), F.lit(None).cast("double")),
    )
    matched = materialize(
        scanned.drop("passages")
        .join(_find_best_matches(scanned, wordings, min_cosine), "file_no", "left")
        .withColumn(
            "own", F.coalesce("own", unrecognised).withField("path", F.col("path"))
        )
    )
    found = F.coalesce("own", "inherited")
    own = F.col("own").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(own, "notice")
        .when(found.isNotNull(), "inherited")
    )
    return join_skewed_lookup(
        matched, _resolve_inherited_licenses(matched), _DIRECTORY_KEYS, F.col("file_no")
    ).select(
        "doc_id",
        "repository.repo",
        "path",
        found["license"].alias("license"),
        origin.alias("origin"),
        found["cosine"].alias("cosine"),
        found["path"].alias("license_path"),
    )


def _extract_passages(
    text: Column, is_license_file: Column, has_cue: Callable[[Column], Column]
) -> Column:
    notices = F.when(
        has_cue(text),
        F.concat(
            *(
                F.filter(F.split(text, breaks), has_cue)
                for breaks in _PASSAGE_SPLIT_PATTERNS
            )
        ),
    )
    whole = F.when(is_license_file, F.array(text))
    return F.array_distinct(F.flatten(F.array_compact(F.array(notices, whole))))


def _build_match_struct(name: Column, cosine: Column, *tie_breaks: Column) -> Column:
    """A licence and its cosine, in a struct that sorts the preferred match first."""
    tier = F.when(name == UNRECOGNISED, 2).when(name == PROPRIETARY, 1).otherwise(0)
    rank = tier.alias("tier"), (-cosine).alias("distance"), *tie_breaks
    return F.struct(*rank, name.alias("license"), cosine.alias("cosine"))


def _find_best_matches(
    scanned: DataFrame, wordings: DataFrame, min_cosine: float
) -> DataFrame:
    """The best match of each ``file_no`` that has one, as ``own``."""
    passages = scanned.select("file_no", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage_id", F.unhex(F.sha2("text", 256)))
    distinct = materialize(
        passages.select("passage_id", "text").dropDuplicates(["passage_id"])
    )
    cosines = _score_windows(distinct, wordings, min_cosine).unionByName(
        compute_template_similarity(distinct, wordings, min_cosine).withColumn(
            "width", F.lit(0)
        )
    )
    name = F.col("template_id.license")
    width = F.col("width")
    match = _build_match_struct(name, F.col("cosine"), (-width).alias("brevity"))
    # A passage that matches a grant as a whole keeps that licence, whichever others it mentions or contains.
    matches = materialize(
        cosines.filter(F.col("cosine") >= min_cosine)
        .groupBy("passage_id", name)
        .agg(
            F.min(match).alias("match"),
            F.min(F.when((width == 0) & (name != PROPRIETARY), match)).alias("whole"),
        )
        .groupBy("passage_id")
        .agg(
            F.min_by(
                "match", F.struct(F.col("whole").isNull(), "whole", "match")
            ).alias("match")
        )
    )
    found = join_skewed_lookup(
        passages.drop("text"), matches, ["passage_id"], F.col("file_no")
    )
    return found.groupBy("file_no").agg(
        F.min("match").dropFields("brevity").alias("own")
    )


def _score_windows(
    passages: DataFrame, wordings: DataFrame, min_cosine: float
) -> DataFrame:
    """Each window's ``cosine`` to the template it quotes; null below the minimum. Equal windows are compared once."""
    window_id = F.struct("template_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    windows = materialize(
        extract_quote_windows(passages, wordings).withColumn("window_id", window_id)
    )
    distinct = windows.select(
        F.col("window_id").alias("passage_id"), "template_id", "text"
    ).distinct()
    cosines = compute_paired_similarity(distinct, wordings, min_cosine)
    cosines = materialize(
        cosines.select(F.col("passage_id").alias("window_id"), "cosine")
    )
    return join_skewed_lookup(
        windows.drop("text"), cosines, ["window_id"], F.col("passage_id")
    ).drop("window_id")


def _resolve_inherited_licenses(matched: DataFrame) -> DataFrame:
    """For each directory at or below a licence file, the match that it inherits. Directories are arrays of names."""
    licensed = materialize(
        matched.filter("is_license_file")
        .groupBy(*_DIRECTORY_KEYS)
        .agg(F.min("own").alias("inherited"))
    )
    depths = F.explode(F.sequence(F.lit(0), F.size("directory")))
    ancestors = (
        matched.select(*_DIRECTORY_KEYS)
        .filter(F.col("directory").isNotNull())
        .distinct()
        .select(
            "repository", F.col("directory").alias("descendant"), depths.alias("depth")
        )
        .withColumn("directory", F.slice("descendant", 1, F.col("depth")))
    )
    return materialize(
        join_skewed_lookup(ancestors, licensed, _DIRECTORY_KEYS, F.col("descendant"))
        .filter(F.col("inherited").isNotNull())
        .groupBy("repository", F.col("descendant").alias("directory"))
        .agg(F.max_by("inherited", "depth").alias("inherited"))
    )
