"""Small document tables that the tests make, and plain versions of what the operators do."""

import hashlib
import re
import string

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, node string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Texts invented for the tests, among them odd ones: null, empty, white space only, very long, repeated.
PROSE = [
    "The quick brown fox jumps over the lazy dog while the old cat sleeps near the warm stove all day long",
    "Der schnelle braune Fuchs springt über den faulen Hund, während die alte Katze am warmen Ofen schläft",
    "A line that many documents share, word for word\nand one of its own: number %d\n  A LINE that many documents share, word for word \t",
]


def table(spark, texts, ids=None, **more):
    """A documents table with columns that clash with names the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, more.get("lang", "en"), f"s{k % 3}" if k % 7 else None, len(t or ""), k, "x") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    many = [PROSE[2] % i for i in range(6)]
    return [None, "", " \n\t ", *PROSE[:2], PROSE[0], *many, PROSE[0].upper(), "wort " * 30_000, "7" * 50_000, "a" * 50_000, "é\n" * 9]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(FOLD))
