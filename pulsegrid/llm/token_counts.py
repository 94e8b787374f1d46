"""Token counts of whole texts under a byte-pair tokenizer with word ends, by a whole-token shortcut.

Most words of a text are a single token. Which ones is proven once, before the job, by encoding every vocabulary
string alone. The job then splits texts into words as the tokenizer does, counts words of that table directly and
merges only the others, each distinct one once.
"""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import map_texts

#: The tokenizer's split pattern; what lies between matches is dropped.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters whose case folding and classes are the same in all Unicode versions in use here: Latin, its accents,
#: general punctuation and currency. Other texts are normalised and split by the tokenizer itself.
PLAIN = regex.compile(r"[\x00-\x1b\x20-\x84\x86-ɏ̀-̿‐-‧‰-⁞₠-₿]*+")
#: What the vocabulary appends to tokens that end a word.
WORD_END = "</w>"
#: Texts whose new words are merged together, and the number of merged words from which a task starts afresh.
TOGETHER, REMEMBERED = 100, 400_000


def single_token_words(tokenizer) -> list[str]:
    """The vocabulary strings that, as a text of their own, encode as exactly one token."""
    from tokenizers.decoders import ByteLevel

    whole = [t.removesuffix(WORD_END) for t in tokenizer.get_vocab() if t.endswith(WORD_END)]
    texts = sorted({ByteLevel().decode([t]) for t in whole})
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e.ids) == 1]


class TokenCounter:
    """Counts the tokens of texts exactly as ``tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, tokenizer, single: list[str]):
        self.tokenizer = tokenizer
        self.single = dict.fromkeys(single, 1)
        self.merged: dict[str, int] = dict(self.single)
        self.split = regex.compile(PATTERN).findall
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def _words(self, text: str) -> list[str]:
        """The tokenizer's own words of a text."""
        if PLAIN.fullmatch(text):
            return self.split(unicodedata.normalize("NFC", text).lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for null and empty ones. Special tokens written out in a text count as one."""
        out = []
        for at in range(0, len(texts), TOGETHER):
            part = [t or "" for t in texts[at:at + TOGETHER]]
            whole = {i: len(self.tokenizer.encode(t, add_special_tokens=False).ids)
                     for i, t in enumerate(part) if any(s in t for s in self.special)}
            found = [[] if i in whole else self._words(t) for i, t in enumerate(part)]
            new = list(set().union(*found).difference(self.merged))
            self.merged.update(zip(new, (len(e.ids) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            out += [whole.get(i, sum(map(self.merged.__getitem__, words))) for i, words in enumerate(found)]
            if len(self.merged) > len(self.single) + REMEMBERED:
                self.merged = dict(self.single)
        return out


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    ``tokenizer_json`` is the content of the tokenizer's file. Texts are read whole; null counts as empty.
    """
    from tokenizers import Tokenizer

    single = single_token_words(Tokenizer.from_str(tokenizer_json))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, single))

    def start():
        text, words = shared.value
        count = TokenCounter(Tokenizer.from_str(text), words).count
        return lambda texts: [count(texts)]

    counted = map_texts(docs.select(F.col(id_col), F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"),
                                    F.col(text_col).alias("_text")), "_text", "n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
