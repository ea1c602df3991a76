"""BPE encoding and decoding with a tokenization automaton.

The automaton accepts exactly the token sequences that BPE can produce. Its
states are tokens, the last one read, and its arcs are labelled with the next.
It is built merge by merge: the gadget of a merge (u, v) takes the arc v away
from every state whose text ends in an u that is still whole at that point, and
adds an arc for the joined token. Spelled out, that is a table of states times
tokens, so the gadgets are kept per token instead, as the merges on its left and
right edge, and an arc is worked out from them when it is first asked for. For
every word exactly one path leads from its first to its last symbol; following
the arcs finds it. Decoding emits the labels of the arcs.

Supports tokenizer files of the `tokenizers` library with a BPE model whose words
end in a suffix, lower-cased in composed form and split by a pattern.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.words import slices
from sensorlens.sources.tables import read_table

NEVER = 1 << 62
#: Distinct words, pieces of words and arcs that a task remembers; each memory is emptied when full.
REMEMBERED_WORDS = 1 << 19
REMEMBERED_ARCS = 1 << 18


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenAutomaton:
    """States and arcs of a BPE model: vocabulary, merges in order of rank, and the suffix of a word's last symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.word_end = word_end
        size = max(vocabulary.values(), default=-1) + 1
        self.left, self.right, self.born = [-1] * size, [-1] * size, [-1] * size
        self.ranks: dict[tuple[int, int], int] = {}
        self.tokens = dict(vocabulary)  # those that BPE can produce
        for rank, (u, v) in enumerate(merges):
            a, b = vocabulary[u], vocabulary[v]
            joined = vocabulary[u + v]
            self.ranks[a, b] = rank
            self.left[joined], self.right[joined], self.born[joined] = a, b, rank
            if u not in self.tokens or v not in self.tokens or not self._stays_apart(a, b, rank):
                self.tokens.pop(u + v, None)
        self.longest = max((len(t) for t in vocabulary), default=0)
        self.arcs: dict[tuple[int, int], bool] = {}

    def _stays_apart(self, a: int, b: int, until: int) -> bool:
        """Whether no merge below rank `until` joins the end of token a with the beginning of token b.

        Of two equal merges the left one goes first, hence the different comparisons.
        """
        a_ends = until
        while a >= 0:
            part, part_ends = b, until
            while part >= 0:
                rank = self.ranks.get((a, part), NEVER)
                if rank < a_ends and rank <= part_ends and rank < until:
                    return False
                part, part_ends = self.left[part], self.born[part]
            a, a_ends = self.right[a], self.born[a]
        return True

    def arc(self, state: int, token: int) -> bool:
        """Work out whether `token` may follow the token `state`, and remember it."""
        if len(self.arcs) >= REMEMBERED_ARCS:
            self.arcs.clear()
        known = self.arcs[state, token] = self._stays_apart(state, token, NEVER)
        return known

    def encode(self, symbols: str) -> list[int]:
        """The tokens of one word, given as one symbol for each byte."""
        end, path, dead = len(symbols), [], set()
        token_of, known_arc, word = self.tokens.get, self.arcs.get, symbols + self.word_end
        at, state, size = 0, None, min(end, self.longest)
        while at < end:
            while size:
                stop = at + size
                token = token_of(word[at:stop] if stop < end else word[at:])
                if token is not None and (not dead or (stop, token) not in dead):
                    if state is None:  # any token may come first
                        break
                    follows = known_arc((state, token))
                    if self.arc(state, token) if follows is None else follows:
                        break
                size -= 1
            if size:
                path.append((token, size))
                at, state = stop, token
                size = min(end - at, self.longest)
            elif path:  # no way on from here
                dead.add((at, state))
                _, size = path.pop()
                at, state = at - size, path[-1][0] if path else None
                size -= 1
            else:
                raise ValueError(f"no token for a symbol of {symbols!r}")
        return [token for token, _ in path]


class Remembered(dict):
    """Results of a function, worked out when first asked for; emptied at REMEMBERED_WORDS entries."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[key] = out = self.function(key)
        return out

    def __reduce__(self):
        return Remembered, (self.function,)


class WordTokenizer:
    """Encodes and decodes texts as a tokenizer file of this kind defines."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.symbols = byte_symbols()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.known_pieces = Remembered(self.encode_piece)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None

    def encode_word(self, word: str) -> bytes:
        """Tokens, as 32-bit integers, of a text without ASCII white space; special tokens count wherever they stand."""
        out = []
        for part in self.at_special.split(word) if self.at_special else [word]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            composed = part if part.isascii() else unicodedata.normalize("NFC", part)
            # one by one, as the last sigma of a word would else get its own form
            lowered = "".join(c.lower() for c in composed) if "Σ" in composed else composed.lower()
            out += [self.known_pieces[piece] for piece in self.pieces.findall(lowered)]
        return b"".join(out)

    def encode_piece(self, piece: str) -> bytes:
        """Tokens of a lower-case piece that the pattern does not split."""
        return array("i", self.automaton.encode("".join([self.symbols[b] for b in piece.encode()]))).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The labels of the tokens' arcs, joined by spaces as the library does without a decoder."""
        return " ".join([self.labels[i] for i in ids])


def encode_documents(
    documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, ids array<int>, decoded string) for each row, given the text of a tokenizer file.

    Null texts count as empty and have no tokens. Repeated rows stay.
    """
    tokenizer = WordTokenizer(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(lambda word: tokenizer.encode_word(word.decode()))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
                ids = [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, np.int32)),
                        "decoded": pa.array([tokenizer.decode(i.tolist()) for i in ids], pa.string()),
                    }
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")


def read_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the tokens of every document of the folder, and a digest of the text decoded from them."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), read_definition("word_bpe_49k.json"))
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
