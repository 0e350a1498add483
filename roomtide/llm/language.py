"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.batches import apply_text_udf, to_utf8_bytes
from roomtide.llm.frames import with_struct_fields

UNDETERMINED = "und"
# Limits the model size, since every task holds it in memory.
MAX_LANGUAGES = 512
# Compression frame size. In longer frames, text would be matched against itself instead of the dictionary.
FRAME_BYTES = 2048

# Makes every frame compressible. Short frames would otherwise be stored raw, with the same size for every language.
_PADDING = b" " * 64
_LETTER_PATTERN = r"\p{L}"
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_DICTIONARY_SCHEMA = "lang string, content binary"
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


def train_dictionaries(
    docs: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 32_768
) -> dict[str, bytes]:
    """Train a zstandard raw-content dictionary per ``lang`` from its top words, in ascending document frequency.

    Frequencies are computed over the full ``text`` of at most ``sample_size`` documents per language, sampled by a
    hash of ``doc_id``. Rows with a null language or no letters are ignored.
    """
    labelled_df = docs.select("doc_id", "lang", "text").dropna(subset="lang")
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    # Prefilter so that only about twice the sample size is shuffled per language, however common it is.
    sample_key = F.abs(F.xxhash64("doc_id") / 2.0**63)
    candidates_df = labelled_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    candidates_df = candidates_df.filter(sample_key * F.col("count") <= 2 * sample_size)
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    )
    sample_df = ranked_df.filter(
        (F.col("rank") <= sample_size) & F.col("text").rlike(_LETTER_PATTERN)
    )

    def build_dictionary(group: pa.Table) -> pa.Table:
        doc_frequencies = Counter(
            word
            for text in set(group["text"].to_pylist())
            for word in set(_words(text))
        )
        content = b" ".join(
            sorted(
                doc_frequencies,
                key=lambda word: (doc_frequencies[word], -len(word), word),
            )
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "content": [(content + b" ").rjust(8)[-dictionary_bytes:]],
            }
        )

    dictionaries_df = (
        sample_df.select("lang", to_utf8_bytes("text").alias("text"))
        .groupBy("lang")
        .applyInArrow(build_dictionary, _DICTIONARY_SCHEMA)
    )
    return {row.lang: bytes(row.content) for row in dictionaries_df.collect()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add the predicted language of each ``text`` as ``lang_pred``, without truncating long texts.

    ``margin`` is the fraction of bytes the best dictionary saves over the second best, and a text is ``rejected`` if
    that is below ``min_margin``. ``score``, from 0 to 1, is the predicted language's normalized weight, where each
    additional compressed byte halves a language's weight.

    Ties go to the first language in sort order, with a margin of 0. With a single dictionary, the margin is 1. If
    the text is null or has no letters, or there are no dictionaries, the row is ``und``, scores 0 and is rejected.
    Rows are classified independently, other columns are preserved unless they share a name with the four output
    columns, and empty input gives empty output.
    """
    model = dict(dictionaries)
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda: _make_classifier(model, min_margin),
            _PREDICTION_SCHEMA,
            to_utf8_bytes("text"),
        ),
    )


def _words(text: bytes) -> list[bytes]:
    """Tokenize into lowercase words, dropping ASCII digits and punctuation, which carry little language signal."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_ASCII_NON_LETTERS_TO_SPACE)
        .split()
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _make_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[bytes], tuple]:
    compressors = {
        language: _make_compressor(content)
        for language, content in dictionaries.items()
    }
    letter_regex = regex.compile(_LETTER_PATTERN)

    def classify(text: bytes) -> tuple[str, float, float, bool]:
        if not compressors or not letter_regex.search(text.decode(errors="replace")):
            return UNDETERMINED, 0.0, 0.0, True
        normalized = b" %b " % b" ".join(_words(text))
        frames = [
            normalized[start : start + FRAME_BYTES] + _PADDING
            for start in range(0, len(normalized), FRAME_BYTES)
        ]
        (best_size, language), *others = sorted(
            (sum(len(compressor.compress(frame)) for frame in frames), name)
            for name, compressor in compressors.items()
        )
        margin = 1 - best_size / others[0][0] if others else 1.0
        return (
            language,
            1 / (1 + sum(0.5 ** (size - best_size) for size, _ in others)),
            margin,
            margin < min_margin,
        )

    return classify
