"""Secret scanning in SQL functions: a wide pattern finds candidates, a random forest sifts them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    least,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    substr,
    xxhash64,
)

from txflow.llm.documents import text_or_empty
from txflow.llm.forest import RandomForest, train_random_forest
from txflow.llm.shuffles import materialize_and_release_shuffles

# How the keys of well-known issuers begin.
ISSUER_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- eyJ"
)

# Words next to a candidate that speak for a secret, and those that speak against one.
SECRET_KEYWORDS = (
    "auth bearer credential key passphrase passwd password pwd secret token"
)
BENIGN_KEYWORDS = (
    "build checksum commit digest etag hash md5 request revision sha uuid version"
)

# Words in a path that mark settings, and those that mark examples.
CONFIG_PATH_KEYWORDS = "conf credential deploy env prod secret setting"
EXAMPLE_PATH_KEYWORDS = "demo doc example fixture mock readme sample spec template test"

# Words that placeholders and identifiers are made of, and that random keys are not.
DICTIONARY = """
access account admin api application auth base buffer cache change class client code config
connection content context count create data default delete dummy enter error event example factory
fake field file format from get handler here home image index insert item key length list load local
login manager message model name none null number object page pass password path placeholder private
project public read redacted replace request response result sample secret server service session
set source string system table test text this time todo token type update user value with word write
your
"""

_CONTEXT_CHARS = 40
_MAX_LENGTH_FEATURE = 512
_ASSIGNMENT_PREFIX = r"""[=:][ \t]{0,3}["']?"""
_CANDIDATE = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+",
        rf"""{_ASSIGNMENT_PREFIX}(?!//)[\w+/@$!%*.~^-]{{6,}}+={{0,2}}""",
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
    )
)
_PLAIN_WORD = r"\A[A-Za-z][a-z]*[.!]*\z"


def find_candidates(
    documents: DataFrame,
    *,
    path_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Everything that might be a secret: private keys, assigned values and long unbroken strings.

    A row has ``doc_id``, ``path``, the ``value``, its ``start`` in characters from 0, and the text
    just ``before`` and ``after`` it. Plain words are no candidates.
    """
    texts = documents.select(
        col(id_col).alias("doc_id"),
        text_or_empty(path_col).alias("path"),
        text_or_empty(text_col).alias("text"),
    )
    split = texts.filter(col("text").rlike(_CANDIDATE)).select(
        "doc_id",
        "path",
        xxhash64("text").alias("text_hash"),
        regexp_extract_all("text", lit(_CANDIDATE), 0).alias("match"),
        F.split("text", _CANDIDATE).alias("gap"),
    )
    surrounded = arrays_zip(
        "match", "gap", F.slice("gap", 2, size("gap")).alias("following")
    )
    pieces = split.select("*", posexplode(surrounded).alias("n", "at"))
    pieces = pieces.filter("at.match IS NOT NULL").select(
        "doc_id",
        "path",
        "text_hash",
        "n",
        col("at.match").alias("match"),
        (F.length("at.gap") + F.length("at.match")).alias("advance"),
        right("at.gap", lit(_CONTEXT_CHARS)).alias("gap"),
        left("at.following", lit(_CONTEXT_CHARS)).alias("after"),
    )
    document = "doc_id", "path", "text_hash"
    end = F.sum("advance").over(Window.partitionBy(*document).orderBy("n"))
    lead_in = regexp_extract("match", rf"\A{_ASSIGNMENT_PREFIX}", 0)
    value = substr(col("match"), F.length(lead_in) + 1)
    candidates = (
        pieces.repartition(*document)
        .distinct()
        .select(
            "doc_id",
            "path",
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            concat("gap", lead_in).alias("before"),
            "after",
        )
    )
    return candidates.filter(
        ~col("value").rlike(_PLAIN_WORD) | _preceded_by_keyword(SECRET_KEYWORDS)
    )


def train_secret_filter(
    findings: DataFrame,
    *,
    max_findings: int = 10_000,
    trees: int = 24,
    max_depth: int = 7,
    seed: int = 0,
) -> RandomForest:
    """Fit the forest on at most `max_findings` distinct candidates, labelled by ``is_secret``.

    The findings have ``value``, ``before``, ``after`` and ``path`` as `find_candidates` gives
    them; nulls there count as empty. Findings with a null label are left out. Without any, every
    candidate scores one half and so is reported as a secret.
    """
    fields = "value", "before", "after", "path"
    labelled = findings.filter("is_secret IS NOT NULL").select(
        *(text_or_empty(name).alias(name) for name in fields),
        col("is_secret").cast("boolean").alias("label"),
    )
    keyed = labelled.distinct().withColumn(
        "row_key", xxhash64(lit(seed), *fields, "label")
    )
    features = _build_features()
    examples = (
        keyed.orderBy("row_key").limit(max_findings).withColumns(features).drop(*fields)
    )
    cores = findings.sparkSession.sparkContext.defaultParallelism
    examples = materialize_and_release_shuffles(examples.repartition(cores), "findings")
    return train_random_forest(examples, list(features), trees, max_depth, seed)


def scan_secrets(
    documents: DataFrame,
    forest: RandomForest,
    *,
    threshold: float = 0.5,
    **columns: str,
) -> DataFrame:
    """Per candidate: ``doc_id``, ``start``, ``end``, ``preview``, ``score`` and ``is_secret``.

    `columns` are those of `find_candidates`. The offsets are half-open, in characters; the preview
    shows only the first three, so that the report leaks nothing. A score of `threshold` or more is
    a secret.

    Whole texts are searched. A null or empty text has no candidates, and a null path is empty.
    Rows repeated in id, path and text are reported once; null ids are passed through. Other
    columns are ignored; no rows give no rows. Only candidates are shuffled.
    """
    scored = (
        find_candidates(documents, **columns)
        .withColumns(_build_features())
        .select(
            "doc_id",
            "start",
            (col("start") + F.length("value")).alias("end"),
            concat(left("value", lit(3)), lit("...")).alias("preview"),
            forest.probability().alias("score"),
        )
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(sorted(words.split(), key=len, reverse=True))})"


def _preceded_by_keyword(cues: str) -> Column:
    """Whether the word right before the candidate holds a cue."""
    return col("before").rlike(rf"(?i){_regex_alternation(cues)}\w{{0,8}}\W{{1,8}}\z")


def _build_features() -> dict[str, Column]:
    value = col("value")
    length = greatest(F.length(value), lit(1))

    def percent(count: Column) -> Column:
        return floor(20 * count / length) * 5

    def transitions(pattern: str) -> Column:
        return percent(regexp_count(value, lit(pattern)))

    def covered(pattern: str) -> Column:
        return percent(length - F.length(regexp_replace(value, pattern, "")))

    around = concat_ws(" ", "before", "after")
    features = {
        "length": least(length, lit(_MAX_LENGTH_FEATURE)),
        "digit_transitions": transitions(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": transitions(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": transitions(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "repeats": transitions(r"(.)(?=\1)"),
        "digits": covered("[0-9]+"),
        "dictionary_coverage": covered(f"(?i){_regex_alternation(DICTIONARY)}"),
        "issuer_prefix": value.rlike(
            rf"\A(?:{_regex_alternation(ISSUER_PREFIXES)}|-----BEGIN)"
        ),
        "settings_path": col("path").rlike(
            f"(?i){_regex_alternation(CONFIG_PATH_KEYWORDS)}"
        ),
        "example_path": col("path").rlike(
            f"(?i){_regex_alternation(EXAMPLE_PATH_KEYWORDS)}"
        ),
        "assigned": col("before").rlike(rf"{_ASSIGNMENT_PREFIX}\z"),
        "secret_cue_before": _preceded_by_keyword(SECRET_KEYWORDS),
        "harmless_cue_before": _preceded_by_keyword(BENIGN_KEYWORDS),
        "secret_cue_near": around.rlike(
            rf"(?i)\b{_regex_alternation(SECRET_KEYWORDS)}\b"
        ),
        "harmless_cue_near": around.rlike(
            rf"(?i)\b{_regex_alternation(BENIGN_KEYWORDS)}\b"
        ),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
