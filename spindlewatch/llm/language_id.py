"""Identify the language of web pages by Bayesian fusion of text, HTML declarations and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the corpus.
These priors and the reliability of each declaration are learnt by summing the text-only posteriors of all other
pages in the group (leave-one-out), which down-weights an incorrect ``lang="en"`` inherited from a template.
Pages in a language unknown to the model are detected first and excluded from the group statistics.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    create_map,
    element_at,
    expr,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    zip_with,
)

from spindlewatch.llm.corpus import coalesce_empty, url_host
from spindlewatch.llm.language_model import LanguageModel
from spindlewatch.operators.joins import Lookup
from spindlewatch.sources.storage import store

UNDETERMINED_LANG = "und"
# Weight of the parent group's prior, as a pseudo-count of pages.
PRIOR_STRENGTH = 5.0

# Fraction of that prior assigned to the language indicated by a declaration or suffix.
_HINT_WEIGHT = 0.9
# Prior odds that a page is in none of the model's languages.
_UNKNOWN_ODDS = 1e-3
# Second-level country suffixes, as in example.co.uk, where the domain has three labels.
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2}$"
# Country suffixes whose primary language code differs from the suffix itself.
_SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "dk": "da",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "se": "sv",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}
# Matches everything up to the next start or end tag of the current element.
_ELEMENT_CONTENT_PATTERN = r"(?:[^<]++|<(?!/?\k<part>[\s>]))*+"
# Matches markup and template sections, which may be in the site's language rather than the page's. For an unclosed
# section only the tag is stripped, unless it is a footer and the page is truncated within its text.
_IGNORED_HTML_PATTERN = (
    r"(?is)<(script|style)[\s>].*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    rf"|<(?<part>nav|footer|aside)[\s>]{_ELEMENT_CONTENT_PATTERN}(?:<\k<part>[\s>]{_ELEMENT_CONTENT_PATTERN}</\k<part>\s*>{_ELEMENT_CONTENT_PATTERN})*+</\k<part>\s*>"
    r"|<footer(?:\s[^<>]*+)?>[^<]*+\z|<[^<>]*+>|&#?\w++;"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


def _extract_language_signals(pages: DataFrame) -> DataFrame:
    """Extract visible ``text``, ``declared`` language, ``host``, ``domain`` and ``suffix``; empty if missing."""
    host = regexp_replace(url_host(), r"^.*@|\.?(?::\d*)?$", "").alias("host")
    declarations = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    three_label_domain = when(
        col("host").rlike(_SECOND_LEVEL_SUFFIX_PATTERN),
        substring_index("host", ".", -3),
    )
    return pages.select("page_id", host, coalesce_empty("html")).select(
        "page_id",
        "host",
        coalesce(three_label_domain, substring_index("host", ".", -2)).alias("domain"),
        substring_index("host", ".", -1).alias("suffix"),
        lower(coalesce(*declarations, lit(""))).alias("declared"),
        regexp_replace("html", _IGNORED_HTML_PATTERN, " ").alias("text"),
    )


def _with_posterior(df: DataFrame, name: str, log_weights: Column) -> DataFrame:
    """Add the softmax of ``log_weights``. Each step is its own column to avoid recomputing it per language."""
    weighted = df.withColumn(name, log_weights).withColumn("peak", array_max(name))
    weighted = weighted.withColumn(
        name, expr(f"transform({name}, weight -> exp(weight - peak))")
    )
    summed = weighted.withColumn(
        "total", expr(f"aggregate({name}, 0D, (sum, weight) -> sum + weight)")
    )
    return summed.withColumn(
        name, expr(f"transform({name}, weight -> weight / total)")
    ).drop("peak", "total")


def _with_votes(scored: DataFrame) -> DataFrame:
    """Add ``is_known``, ``unknown_log_odds`` and ``vote``, the text-only posterior (zeros for unknown languages)."""
    log_odds = (
        col("log_background") - array_max("log_likelihoods") + math.log(_UNKNOWN_ODDS)
    )
    flagged = scored.withColumns(
        {"unknown_log_odds": log_odds, "is_known": log_odds <= 0}
    )
    with_votes = _with_posterior(flagged, "vote", col("log_likelihoods"))
    return with_votes.withColumn(
        "vote", expr("transform(vote, share -> if(is_known, share, 0))")
    )


def _apply_language_hint(prior: Column, hint: Column, languages: Column) -> Column:
    """Shift ``prior`` towards the language code ``hint`` if the model supports that language."""
    shifted = zip_with(
        prior,
        languages,
        lambda prob, lang: (1 - _HINT_WEIGHT) * prob
        + _HINT_WEIGHT * (lang == hint).cast("double"),
    )
    return when(array_contains(languages, hint), shifted).otherwise(prior)


def _smoothed_prior(group: str, parent_prior: Column, strength: float) -> Column:
    """Return the group's leave-one-out Dirichlet mean, or ``parent_prior`` if the group key is empty."""
    other_votes = zip_with(
        f"{group}_votes",
        "vote",
        lambda votes, own_vote: greatest(votes - own_vote, lit(0.0)),
    )
    total_weight = col(f"{group}_pages") - col("is_known").cast("int") + strength
    mean = zip_with(
        other_votes,
        parent_prior,
        lambda votes, prob: (votes + strength * prob) / total_weight,
    )
    return when(col(group) == "", parent_prior).otherwise(mean)


def identify_languages(
    pages: DataFrame, model: LanguageModel, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Predict each page's language. Returns ``page_id``, ``lang``, ``confidence`` and the per-signal predictions
    ``text_lang``, ``declared_lang`` and ``host_lang``.

    Uses all visible text except menus and footers. Without HTML the prediction relies on the URL; without a URL it
    relies on the markup and the corpus prior. Ties are broken alphabetically. Returns ``und`` if the text matches
    none of the model's languages (e.g. another script) or the model has no languages. Null and duplicate ids pass
    through, duplicate rows each count towards the priors, other columns are ignored, and empty input yields no rows.
    """
    if not model.languages:
        null_columns = (
            f"string(null) AS {name}_lang" for name in ("text", "declared", "host")
        )
        return pages.selectExpr(
            "page_id",
            f"'{UNDETERMINED_LANG}' AS lang",
            "double(null) AS confidence",
            *null_columns,
        )

    languages = lit(list(model.languages))
    lang_indices = range(len(model.languages))
    scored = store(_with_votes(model.score(_extract_language_signals(pages))))
    vote_sums = array(
        *(coalesce(F.sum(col("vote")[i]), lit(0.0)) for i in lang_indices)
    )
    corpus_votes = [count + 1 for count in scored.agg(vote_sums).first()[0]]
    corpus_prior = lit([count / sum(corpus_votes) for count in corpus_votes])

    df = scored
    for group in ("declared", "suffix", "domain", "host"):
        totals = scored.groupBy(group).agg(
            vote_sums.alias(f"{group}_votes"),
            count_if("is_known").alias(f"{group}_pages"),
        )
        df = Lookup(totals, [group]).attach_to(df)

    suffix_to_lang = create_map(
        *(lit(code) for pair in _SUFFIX_LANGUAGES.items() for code in pair)
    )
    df = df.withColumn(
        "prior",
        _apply_language_hint(
            corpus_prior, coalesce(suffix_to_lang[col("suffix")], "suffix"), languages
        ),
    )
    for group in ("suffix", "domain", "host"):
        df = df.withColumn("prior", _smoothed_prior(group, col("prior"), strength))
    declared_probs = _smoothed_prior(
        "declared",
        _apply_language_hint(corpus_prior, col("declared"), languages),
        strength,
    )
    declared_ratios = zip_with(
        declared_probs,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    log_context = zip_with(
        "prior", declared_ratios, lambda prior, ratio: log(prior * ratio)
    )
    fused = _with_posterior(
        df,
        "posterior",
        zip_with("log_likelihoods", log_context, lambda text, context: text + context),
    )

    def argmax_language(name: str) -> Column:
        return element_at(languages, array_position(name, array_max(name)).cast("int"))

    def mask_unknown(lang: Column) -> Column:
        return when(col("is_known"), lang).otherwise(UNDETERMINED_LANG)

    return fused.select(
        "page_id",
        mask_unknown(argmax_language("posterior")).alias("lang"),
        expr(
            "if(is_known, array_max(posterior), 1 / (1 + exp(-unknown_log_odds))) AS confidence"
        ),
        when(
            array_min("log_likelihoods") < 0,
            mask_unknown(argmax_language("log_likelihoods")),
        ).alias("text_lang"),
        nullif("declared", lit("")).alias("declared_lang"),
        argmax_language("prior").alias("host_lang"),
    )
