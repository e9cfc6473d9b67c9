import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import slice_texts
from skyledger.llm.words import TokenizedTexts, tokenize_normalized, hash_ngrams
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = st.sampled_from([*"aAb1 .\n\0éÉ😀", "abcdefgh", "x" * 31])
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_hashes_match_reference_tokenizer(texts):
    tokens = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokens.strings().to_pylist() == expected
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = tokens.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngrams_do_not_cross_text_boundaries(texts, n):
    tokens = TokenizedTexts(pa.array(texts, pa.string()))
    _, hashes = hash_ngrams(tokens.hashes(), tokens.rows, n)
    expected = [
        tuple(w[i : i + n]) for w in map(words_of, texts) for i in range(len(w) - n + 1)
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_tokenize_normalized_casefolds_and_handles_nulls_and_invalid_utf8():
    # The invalid UTF-8 bytes are synthetic test data.
    texts = pa.array([None, b"", b"A \xff\xfe B", "«ÉTÉ»—Maß".encode()]).view(
        pa.string()
    )
    tokens = tokenize_normalized(texts)
    assert tokens.counts.tolist() == [0, 0, 3, 2]
    assert tokens.strings().to_pylist() == ["a", "\ufffd\ufffd", "b", "été", "mass"]


def test_slice_texts_respects_limits_and_isolates_oversized_text():
    texts = pa.array(["ab", None, "cd", "much too long", "e", "f", "g", "h"])
    ranges = [
        (rows.start, rows.stop) for rows in slice_texts(texts, max_bytes=4, max_rows=3)
    ]
    assert ranges == [(0, 3), (3, 4), (4, 7), (7, 8)]
