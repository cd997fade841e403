"""Detect credentials in a corpus and distinguish leaks from examples, using only Spark SQL.

Regexes find candidates but can't tell whether a key is real. Corpus frequency provides that signal:
an example key from documentation is copied by many owners, while a real key appears only under the
owner who leaked it. Each candidate is therefore hashed, and distinct owners and repositories are
counted per hash across the corpus. The raw values are never shuffled, stored or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import DOCUMENT_KEY, document_key, text_or_empty
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import null_safe_join
from tillbook.sources.workspace import stage

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


@dataclass(frozen=True)
class SecretRule:
    """A regex whose capture `group` is a candidate if it has at least `least_length` characters.

    The group must end where the match ends. A `base` rule reports the full match of every
    candidate. Other rules report a candidate only if it is classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    base: bool = False


# Common credential formats and documented access token prefixes.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=12,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", base=True),
    SecretRule("hex", r"[0-9a-f]{16,}", base=True),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]{8,}+)(?=@)", group=1),
    SecretRule("bearer", r"Bearer\x20([\w.~+/=-]{16,})", group=1),
    SecretRule("prefixed", r"(?<!\w)(?:gh[pousr]_|xox[abprs]-|[rs]k[_-])[\w-]{16,}"),
    SecretRule("opaque", r"(?<![\w+-])[\w+-]{32,}+={0,2}"),
)

# Keywords and repeated characters that indicate a placeholder. Only repeats of A-Z ignore case,
# because Java reads past the end of the input on a case-insensitive backreference to a non-BMP
# character.
_PLACEHOLDER_PATTERN = (
    r"(?i:example|sample|dummy|changeme|placeholder|your[_-]|12345678|abcdefg|([a-z])\1{5})"
    r"|(.)\2{5}"
)
_MIN_DISTINCT_CHARACTERS = 8


def find_candidates(
    docs: DataFrame,
    owner: str = "source",
    repository: str | None = None,
    max_owners: int = 2,
    max_repositories: int = 25,
) -> DataFrame:
    """Return one row per candidate secret: `doc_id`, `text_hash`, `kind`, `match_start`, `start`,
    `end`, `secret_sha256`, `n_owners`, `n_repositories` and `verdict`.

    The value begins at `start`, and the full match, including any key name, at `match_start`.
    Offsets are 0-based code points, and `end` is exclusive. A value is an `example` if it has more
    than `max_owners` owners, or multiple owners and more than `max_repositories` repositories.
    Otherwise it is `live` if it looks random, and `weak` if not. Without a `repository` column,
    each distinct text of an owner counts as a repository. All null owners count as one owner.
    Duplicate rows are counted and returned once.
    """
    matches = stage(_find_matches(docs, owner, repository))
    with_counts = lookup_join(
        _with_offsets(matches),
        _count_owners_and_repositories(matches),
        ["secret_sha256"],
        row_id="doc_id",
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners > max_owners) | (
        (n_owners > 1) & (n_repositories > max_repositories)
    )
    verdict = (
        F.when(is_example, EXAMPLE).when(F.col("looks_random"), LIVE).otherwise(WEAK)
    )
    return with_counts.select(
        *DOCUMENT_KEY,
        "kind",
        "match_start",
        "start",
        "end",
        "secret_sha256",
        n_owners,
        n_repositories,
        verdict.alias("verdict"),
    )


def scan_for_secrets(docs: DataFrame, **options: str | int) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array of (`kind`, `start`, `end`, `verdict`).

    Each base rule candidate gets a span over its full match. Each value classified as live, from
    any rule, gets a separate span of kind `live`. Spans are sorted by start, then by kind in
    `SECRET_RULES` order. The array is empty for null texts and texts without findings. `options`
    are passed to `find_candidates`.
    """
    base_kinds = [rule.kind for rule in SECRET_RULES if rule.base]
    base_kind = F.when(F.col("kind").isin(base_kinds), F.col("kind"))
    live_kind = F.when(F.col("verdict") == LIVE, LIVE)
    findings = find_candidates(docs, **options).withColumn(
        "kind", F.explode(F.array_compact(F.array(base_kind, live_kind)))
    )
    start = F.when(F.col("kind") == LIVE, F.col("start")).otherwise(
        F.col("match_start")
    )
    findings = findings.withColumn("start", start)
    kind_order = F.array_position(F.lit([*base_kinds, LIVE]), F.col("kind")).alias(
        "order"
    )
    span = F.struct("kind", "start", "end", "verdict").alias("span")
    spans = F.sort_array(F.collect_set(F.struct("start", kind_order, span)))["span"]
    spans_by_doc = findings.groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))
    joined = null_safe_join(
        docs.select(*document_key()), spans_by_doc, DOCUMENT_KEY, "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _find_matches(docs: DataFrame, owner: str, repository: str | None) -> DataFrame:
    """Return all matches of every rule, including those below the minimum length.

    `advance` is the distance from the end of the rule's previous match to the end of this one.
    """
    extracted = docs.select(
        *document_key(),
        F.col(owner).alias("owner"),
        F.xxhash64(repository or text_or_empty()).alias("repository"),
        F.array(*[_extract_rule_matches(rule) for rule in SECRET_RULES]).alias(
            "by_rule"
        ),
    )
    source_cols = [*DOCUMENT_KEY, "owner", "repository"]
    matches = extracted.select(*source_cols, F.inline(F.flatten("by_rule")))
    return matches.select(
        *source_cols,
        "kind",
        "number",
        "advance",
        "match_length",
        F.length("value").alias("length"),
        F.sha2("value", 256).alias("secret_sha256"),
        _looks_random(F.col("value")).alias("looks_random"),
    )


def _extract_rule_matches(rule: SecretRule) -> Column:
    """Extract a rule's matches from the text.

    Spark doesn't expose match offsets, so they are derived from the gaps between matches.
    """
    text = text_or_empty()
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("match_length"),
            F.when(F.length(part["value"]) >= rule.least_length, part["value"]).alias(
                "value"
            ),
        )

    matched = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(
        text.rlike(rule.pattern), F.transform(matched, to_match_struct)
    ).otherwise(F.array())


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Return the candidates with their `match_start`, `start` and `end` offsets."""
    window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    deduplicated = matches.drop("owner", "repository").distinct()
    candidates = deduplicated.withColumn("end", F.sum("advance").over(window)).dropna(
        subset="secret_sha256"
    )
    return candidates.withColumns(
        {
            "match_start": F.col("end") - F.col("match_length"),
            "start": F.col("end") - F.col("length"),
        }
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Compute exact distinct counts per secret, pre-aggregating hot keys before each shuffle."""
    sources = matches.select("secret_sha256", "owner", "repository").dropna(
        subset="secret_sha256"
    )
    per_owner = sources.distinct().groupBy("secret_sha256", "owner").count()
    return per_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _looks_random(value: Column) -> Column:
    """Check that a value has enough distinct characters and isn't a placeholder, number or words."""
    is_varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    is_mixed = value.rlike("^AKIA|[0-9][A-Za-z]") & value.rlike("^AKIA|[A-Za-z][0-9]")
    return is_varied & is_mixed & ~value.rlike(_PLACEHOLDER_PATTERN)
