"""Byte-pair encoding by an automaton over tokens, and decoding by its arc labels."""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession

from keelson.llm.batches import map_texts
from keelson.sources.tables import load_table

# Letters and digits that Unicode added after version 16, which the tokenizers library follows.
LATER_LETTERS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
LATER_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"


def splitter(letter: str, digit: str) -> regex.Pattern:
    """Cuts text into words, numbers, runs of other characters, and white space."""
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?(?:(?!{letter}|{digit})\S)+|\s+(?!\S)|\s+")


LATER = "[" + "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in (LATER_LETTERS + " " + LATER_DIGITS).split()) + "]"
HAS_LATER = regex.compile(LATER)
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPLIT_LATER = splitter(rf"(?:(?!{LATER})\p{{L}})", rf"(?:(?!{LATER})\p{{N}})")
CACHE = 300_000  # words of each of the two generations kept
ARCS = 1_000_000  # compiled pairs of tokens kept
_coders: dict[str, "Automaton"] = {}


def printable_bytes() -> dict[str, int]:
    """The vocabulary file's character for each byte: printable Latin-1 stands for itself, the rest follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordCache(dict):
    """Encodings of the words met lately: at most two generations of CACHE words, found by indexing."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.encode(word)
        if len(word) < 40:
            if len(self) > CACHE:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class State(dict):
    """A row of the byte table: the next state by byte. A missing entry is compiled when first asked for.

    A state stands for the longest bytes read last that start a token, and
    lists the tokens that end there, longest first.
    """

    __slots__ = ("states", "start", "ends")

    def __init__(self, states: dict[bytes, "State"], start: bytes, ids: dict[bytes, int]):
        super().__init__()
        self.states, self.start = states, start
        self.ends = [(len(start) - at, ids[start[at:]]) for at in range(len(start)) if start[at:] in ids]

    def __missing__(self, byte: int) -> "State":
        start = self.start + bytes([byte])
        while start not in self.states:
            start = start[1:]
        self[byte] = state = self.states[start]
        return state


class States(dict):
    """The states by the start of a token that they stand for."""

    def __init__(self, ids: dict[bytes, int]):
        super().__init__()
        self.ids, self.starts = ids, {t[:size] for t in ids for size in range(len(t) + 1)}

    def __contains__(self, start: bytes) -> bool:
        return start in self.starts

    def __missing__(self, start: bytes) -> State:
        self[start] = state = State(self, start, self.ids)
        return state


class Arcs(dict):
    """Whether a token may follow another, by the pair of them.

    At first every byte may follow every other. Each merge (u, v) adds a
    gadget: the arc v leaves the state of u, and the merged token takes over
    the arcs into u and the state behind v as they are at that time. States
    share what they inherit, so a merge costs one entry, and a pair's arc is
    compiled when first asked for.
    """

    def __init__(self, merges: list[tuple[int, int, int]]):
        """`merges`: left part, right part and merged token, in order."""
        super().__init__()
        self.cut = {(u, v): step for step, (u, v, _) in enumerate(merges)}
        self.made = {token: (u, v, step) for step, (u, v, token) in enumerate(merges)}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= ARCS:
            self.clear()
        self[pair] = follows = self.compile(*pair)
        return follows

    def compile(self, state: int | None, token: int) -> bool:
        until = 1 << 60
        while state is not None:
            into, since = token, 1 << 60
            while into is not None:
                step = self.cut.get((state, into))
                if step is not None and step < until and step <= since:
                    return False
                into, _, since = self.made.get(into, (None, None, 0))
            _, state, until = self.made.get(state, (None, None, 0))
        return True


class Automaton:
    """Accepts exactly one token sequence per byte string: its encoding.

    The start of an encoding is the encoding of a start of the text. So each
    place has one last token: of those that end there, the one that may follow
    the last token of the place where it starts.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        to_byte, vocab = printable_bytes(), model["model"]["vocab"]
        self.labels = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.ids = {self.labels[i]: i for i in vocab.values()}
        self.start = States(self.ids)[b""]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.arcs = Arcs([(vocab[u], vocab[v], vocab[u + v]) for u, v in merges])
        self.known = WordCache(self.encode_word)
        self.breaks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode_word(self, word: str) -> tuple[int, ...]:
        """One pass over the bytes notes each place's last token; the encoding is then read from the end."""
        state, arcs, last = self.start, self.arcs, [None]
        for at, byte in enumerate(word.encode(), 1):
            state = state[byte]
            for size, token in state.ends:
                if size == at or arcs[last[at - size], token]:
                    break
            last.append(token)
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.labels[last[at]])
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        split = SPLIT if text.isascii() or not HAS_LATER.search(text) else SPLIT_LATER
        for part in self.breaks.split(text) if self.breaks else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            out += chain.from_iterable(map(self.known.__getitem__, split.findall(part)))
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def coder(held) -> Automaton:
    """The automaton of a broadcast vocabulary file, built once per Python worker."""
    digest, spec = held.value
    if digest not in _coders:
        _coders[digest] = Automaton(spec)
    return _coders[digest]


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, token ids and the text decoded from them; null text gives no tokens."""
    held = shared_spec(docs, vocabulary)

    def code(text: bytes):
        automaton = coder(held)
        ids = automaton.encode(text.decode())
        return ids, automaton.decode(ids)

    return map_texts(docs, code, "ids array<int>, decoded string")


def shared_spec(docs: DataFrame, vocabulary: str | None):
    """The vocabulary file, of fixed size, and its digest, read once and sent to the executors."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    return docs.sparkSession.sparkContext.broadcast((hashlib.sha256(spec.encode()).hexdigest(), spec))


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the comma-joined ids and of the decoded text."""
    held = shared_spec(docs, vocabulary)

    def digest(text: bytes):
        automaton = coder(held)
        ids = automaton.encode(text.decode())
        return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(automaton.decode(ids).encode()).hexdigest())

    return map_texts(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(load_table(spark, folder, "documents"))
