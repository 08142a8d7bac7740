"""Weighted MinHash document fingerprints, using only built-in DataFrame functions.

Implements consistent weighted sampling (Ioffe, ICDM 2010). Each text is a bag of words weighted by term frequency.
Two bags produce the same sample with probability equal to their generalised Jaccard similarity: the sum of the
minimum weights divided by the sum of the maximum weights. A fingerprint concatenates short hashes of many
independent samples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import DOC_KEY, join_on_doc_key, select_with_doc_key

_DIGITS_PER_SAMPLE = 4


def fingerprint_documents(docs: DataFrame, n_samples: int = 64) -> DataFrame:
    """Add a ``fingerprint`` column, as defined by ``fingerprint_texts``.

    The fingerprint depends only on the full text, so null ids, duplicate ids and duplicate rows are handled like
    any other row. Other columns are preserved, and empty input gives empty output.
    """
    return join_on_doc_key(
        docs, fingerprint_texts(select_with_doc_key(docs, "text"), DOC_KEY, n_samples)
    )


def fingerprint_texts(
    texts: DataFrame, keys: Sequence[str], n_samples: int = 64
) -> DataFrame:
    """Return one row per distinct ``keys`` value with the ``fingerprint`` of its ``text``: four hex digits per sample.

    Texts are lower-cased and tokenized on ASCII whitespace. Null texts and texts without words share a single
    fingerprint that differs from all others. Term frequencies are computed within each row and samples are
    aggregated map-side, so at most one row per text is shuffled.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")
    term_hashes = F.sort_array(
        F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))
    )
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    tokenized = texts.select(*keys, term_hashes).toDF(*key_aliases, "terms")

    # Sorting makes equal terms adjacent, so a term's frequency is the distance between consecutive run ends.
    run_ends = F.transform(
        "terms",
        lambda term, i: F.when(term == F.get("terms", i + 1), 0).otherwise(i + 1),
    )
    runs = tokenized.withColumn("ends", F.array_remove(run_ends, 0)).select(
        "*", F.posexplode_outer("ends").alias("run", "end")
    )
    term_frequencies = runs.selectExpr(
        *key_aliases,
        "coalesce(get(terms, end - 1), 0) AS term",
        "coalesce(end - get(ends, run - 1), end, 1) AS weight",
    )
    samples = [
        F.max(_weighted_minhash_score(F.col("term"), F.col("weight"), i))
        for i in range(n_samples)
    ]
    signatures = term_frequencies.groupBy(*key_aliases).agg(
        *(sample.alias(f"sample_{i}") for i, sample in enumerate(samples))
    )
    sample_hashes = F.transform(
        F.array(*signatures.columns[len(key_aliases) :]), _short_hash
    )
    return signatures.select(
        *key_aliases, F.lower(F.array_join(sample_hashes, ""))
    ).toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples that match in two fingerprints."""

    def samples_match(start: Column) -> Column:
        return F.substring(left, start, _DIGITS_PER_SAMPLE) == F.substring(
            right, start, _DIGITS_PER_SAMPLE
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS_PER_SAMPLE))
    return F.size(F.filter(starts, samples_match)) / F.size(starts)


def _weighted_minhash_score(term: Column, weight: Column, sample_index: int) -> Column:
    """Return a term's score for ``sample_index``. The maximum score is the sample; it identifies the term and step.

    With r and c drawn from Gamma(2, 1) and a uniform beta, the term's step is t = floor(ln(weight) / r + beta), and
    the term with the smallest a = c / exp(r (t - beta + 1)) is selected. The score is exp(-a).

    A Gamma(2, 1) variable is the sum of two exponential variables, whose fractions of the sum are uniform and
    independent of it. Three uniform variables u, v, w therefore give independent c = -ln(u v),
    r = -ln(w) - ln(-ln(u) / c) and beta = -ln(w) / r. Then a = -ln(u) exp(-r t), so in the common case of weight 1,
    where the step is 0, the score is simply u and no logarithm is computed.
    """
    u, v, w = (_hash_to_uniform(term, 3 * sample_index + offset) for offset in range(3))
    gamma_c = -F.ln(u * v)
    gamma_r = -F.ln(w * -F.ln(u) / gamma_c)
    step = F.floor(F.ln(weight / w) / gamma_r)
    return F.when(weight == 1, u).otherwise(F.pow(u, F.exp(-gamma_r * step)))


def _hash_to_uniform(term: Column, seed: int) -> Column:
    """Hash the term and seed to a deterministic uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), term), 11).bitwiseOR(1) * 2.0**-53
    )


def _short_hash(sample: Column) -> Column:
    return F.lpad(
        F.hex(F.xxhash64(sample).bitwiseAND(16**_DIGITS_PER_SAMPLE - 1)),
        _DIGITS_PER_SAMPLE,
        "0",
    )
