"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each text is reduced to its distinct words, so case, punctuation and repetition do not affect the result.
Literals are not entropy-coded, so almost all compression comes from dictionary matches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import make_text_udf
from tierline.llm.corpus import sample_strata, select_texts

UNDETERMINED = "und"

# A long text is compressed in chunks, as it would otherwise serve as its own dictionary.
_CHUNK_BYTES = 4096
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Without compressible padding, a short chunk would be stored uncompressed, hiding small gains.
_PADDING = bytes(24)


def _distinct_words(text: str) -> list[bytes]:
    return list(
        dict.fromkeys(text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split())
    )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    options = zstandard.ZstdCompressionParameters.from_level(
        -1, min_match=5, hash_log=15, write_content_size=0
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=options
    ).compress


@dataclass(frozen=True)
class LanguageIdModel:
    """Raw dictionaries by language. ``min_margin`` is the relative size reduction required over the runner-up."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.05

    def identifier(self) -> Callable[[str], dict]:
        """Build a function that maps a text to the fields returned by ``identify_languages``."""
        compressors = {
            lang: _make_compressor(content)
            for lang, content in self.dictionaries.items()
        }

        def identify(text: str) -> dict:
            if not compressors or not any(map(str.isalpha, text)):
                return {
                    "lang": UNDETERMINED,
                    "closest": UNDETERMINED,
                    "margin": 0.0,
                    "confidence": 0.0,
                }
            data = b" ".join([b"", *_distinct_words(text), b""])
            chunks = [
                data[start : start + _CHUNK_BYTES] + _PADDING
                for start in range(0, len(data), _CHUNK_BYTES)
            ]
            sizes = sorted(
                (sum(map(len, map(compress, chunks))), lang)
                for lang, compress in compressors.items()
            )
            min_size, closest = sizes[0]
            margin = 1 - min_size / sizes[1][0] if len(sizes) > 1 else 1.0
            # Noise in the compressed size grows with its square root, so scale the differences by that.
            confidence = 1 / sum(
                math.exp(4 * (min_size - size) / math.sqrt(min_size))
                for size, _ in sizes
            )
            lang = closest if margin >= self.min_margin else UNDETERMINED
            return {
                "lang": lang,
                "closest": closest,
                "margin": margin,
                "confidence": confidence,
            }

        return identify


def _build_dictionary(texts: list[str], n_bytes: int) -> bytes:
    """Build a dictionary of the top words by document frequency, most frequent last for the shortest match offsets."""
    doc_freqs = Counter(
        word for text in dict.fromkeys(texts) for word in _distinct_words(text)
    )
    return b"".join(word + b" " for word, _ in reversed(doc_freqs.most_common()))[
        -n_bytes:
    ]


def fit_language_id(
    docs: DataFrame, sample_bytes: int = 2**20, dictionary_bytes: int = 32 * 2**10
) -> LanguageIdModel:
    """Build a dictionary for each value of ``lang`` from a sample of at most ``sample_bytes`` of its texts.

    Rows with a null language or no letters are ignored. If no rows remain, the model labels every text undetermined.
    """
    samples = sample_strata(
        docs.filter(F.col("text").rlike(r"\p{L}")), F.col("lang"), sample_bytes
    )
    return LanguageIdModel(
        {
            lang: _build_dictionary(sample.texts, dictionary_bytes)
            for lang, sample in samples.items()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, the ``closest`` language, its ``margin`` and a ``confidence`` in [0, 1] per row.

    ``lang`` is the closest language, or 'und' if the margin is too small. This includes ties, where ``closest`` is the
    first language by name. Text that is null or has no letters gets 'und' in both columns, with confidence 0.
    """
    identify_udf = make_text_udf(
        model.identifier,
        "lang string, closest string, margin double, confidence double",
    )
    return (
        select_texts(docs)
        .select("doc_id", identify_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )
