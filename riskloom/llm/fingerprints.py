"""I-Match fingerprints (Chowdhury et al., 2002) with lexicon randomisation (Kolcz et al., 2004).

The lexicon contains terms within an inverse document frequency (IDF) band, since common terms are
uninformative and rare terms are mostly noise. A signature is the SHA-1 of a text's sorted, distinct
lexicon terms. Changing one term changes the signature, so additional signatures are computed over
random lexicon subsets, some of which exclude the changed term. All processing runs in the JVM.

The band may cover little of a text: in a heavily duplicated text, all the original terms are common
and only the edits remain. In that case, signatures fall back to all terms, using the same subsets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import random_uniform
from riskloom.functions.sqltext import literal
from riskloom.llm.corpus import documents, null_to_empty
from riskloom.llm.workspace import dropping_shuffle_files
from riskloom.operators.skew import broadcast_or_salted_join
from riskloom.runtime import checkpoint_with_metrics

IDF_BAND = (2.0, 8.0)

# Four lexicon subsets at each sampling fraction: 1/4, 1/8, and so on. Dense subsets suit short texts and
# small edits, and sparse ones suit long texts and large edits.
SUBSET_FRACTIONS = tuple(0.5**exponent for exponent in range(2, 10) for _ in range(4))

# Fall back to all of a text's terms if less than this fraction of them is in the IDF band.
_MIN_BAND_FRACTION = 1 / 3

_SEPARATOR = ":"
_MAIN_DIGITS, _SUBSET_DIGITS = 24, 8


def _terms(text: Column) -> Column:
    """Split text into distinct lowercase alphanumeric terms. The first term is always the empty string."""
    return F.array_distinct(
        F.split(F.concat(F.lit(" "), F.lower(text)), r"[^\p{L}\p{M}\p{N}]+")
    )


def _signature(terms: Column, digits: int) -> Column:
    return F.left(F.sha1(F.array_join(terms, " ")), F.lit(digits))


@dataclass(frozen=True)
class Lexicon:
    """A checkpointed table of ``term`` and ``in_band``, excluding rare terms, and its estimated size in bytes."""

    terms: DataFrame
    n_bytes: int

    @classmethod
    def fit(
        cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
    ) -> "Lexicon":
        """Build the lexicon from all documents, computing IDF as ``ln(document count / document frequency)``."""
        docs = documents(docs)
        frequencies = (
            docs.select(F.explode_outer(_terms(F.col("text"))).alias("term"))
            .groupBy("term")
            .count()
        )
        idf = F.ln(docs.count() / F.col("count"))
        min_idf, max_idf = idf_band
        vocabulary = frequencies.filter((idf <= max_idf) & (F.col("term") != ""))
        vocabulary = vocabulary.select("term", (idf >= min_idf).alias("in_band"))
        with dropping_shuffle_files(docs.sparkSession):
            terms, metrics = checkpoint_with_metrics(
                vocabulary, n_bytes="coalesce(sum(octet_length(term) + 64), 0)"
            )
        return cls(terms, metrics["n_bytes"])

    def fingerprint(
        self,
        texts: DataFrame,
        key_cols: Sequence[str],
        fractions: Sequence[float] = SUBSET_FRACTIONS,
        seed: int = 0,
    ) -> DataFrame:
        """Return ``key_cols`` and the ``fingerprint`` of each ``text``. ``key_cols`` must uniquely identify a row.

        A fingerprint contains one signature for the full lexicon and one per subset. A subset's signature
        is empty if the text has none of its terms. If less than a third of a text's terms are in the IDF
        band, both the main and subset signatures are drawn from all of its terms.
        """
        if not 0 < len(fractions) < 64:
            raise ValueError("a fingerprint has between 1 and 63 subsets")
        # Bit k of a term's mask is set if the term belongs to subset k.
        bits = [1 << i for i in range(len(fractions))]
        predicates = (
            f"{random_uniform(seed, str(bit), 'term')} < {literal(fraction)}"
            for bit, fraction in zip(bits, fractions)
        )
        mask_sql = " + ".join(
            f"if({predicate}, {bit}L, 0L)" for bit, predicate in zip(bits, predicates)
        )
        lexicon = self.terms.selectExpr(
            "term AS _term", "in_band AS _in_band", f"{mask_sql} AS _mask"
        )

        exploded_terms = texts.select(
            *key_cols, F.explode_outer(_terms(null_to_empty("text"))).alias("_term")
        )
        in_band = F.col("_in_band")
        term_with_mask = F.struct("_term", "_mask")
        grouped_terms = (
            broadcast_or_salted_join(
                exploded_terms, lexicon, self.n_bytes, "_term", key_cols, "left"
            )
            .groupBy(*key_cols)
            .agg(
                F.collect_list(F.when(in_band, term_with_mask)).alias("_band"),
                F.collect_list(F.when(~in_band, term_with_mask)).alias("_common"),
                F.collect_list(
                    F.when(in_band.isNull() & (F.col("_term") != ""), F.col("_term"))
                ).alias("_rare"),
            )
        )
        rare_terms = F.expr(
            f"transform(_rare, term -> named_struct('_term', term, '_mask', {mask_sql}))"
        )
        is_covered = F.size("_band") >= _MIN_BAND_FRACTION * (
            F.size("_band") + F.size("_common") + F.size("_rare")
        )
        signature_terms = F.when(is_covered, F.col("_band")).otherwise(
            F.concat("_band", "_common", rare_terms)
        )
        sorted_terms = grouped_terms.select(
            *key_cols, F.sort_array(signature_terms).alias("_terms")
        )

        def filter_subset_terms(bit: Column) -> Column:
            return F.filter("_terms", lambda term: term["_mask"].bitwiseAND(bit) != 0)[
                "_term"
            ]

        main_signature = _signature(F.col("_terms._term"), _MAIN_DIGITS)
        subsets = F.transform(F.lit(bits).cast("array<long>"), filter_subset_terms)
        subset_signatures = F.transform(
            subsets,
            lambda terms: F.when(
                F.size(terms) > 0, _signature(terms, _SUBSET_DIGITS)
            ).otherwise(""),
        )
        return sorted_terms.select(
            *key_cols,
            F.concat_ws(_SEPARATOR, main_signature, subset_signatures).alias(
                "fingerprint"
            ),
        )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides. Equal fingerprints score 1."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def fingerprint_documents(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Fit a lexicon on ``docs`` and return each document's ``doc_id`` and ``fingerprint``.

    Identical texts get the same fingerprint, as do all texts without terms, including null and empty ones.
    Rows with a null id are dropped, rows with the same id are counted once, and empty input returns no rows.
    """
    return Lexicon.fit(docs, idf_band).fingerprint(documents(docs), ["doc_id"])
