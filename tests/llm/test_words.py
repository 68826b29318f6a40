import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardveil.llm import words
from cardveil.llm.tasks import iter_batch_slices
from cardveil.llm.words import WordCache

TEXTS = st.text("aaaaaab\x00é \n\xa0", max_size=90)


def bracketed(found: list[str]) -> list[bytes]:
    return [f"<{word}>".encode() for word in found]


def expected(text: str) -> bytes:
    return b"".join(b"<%s>" % word for word in text.encode().split() or [b""])


@settings(deadline=None, max_examples=50)
@given(st.lists(st.lists(TEXTS, min_size=1), max_size=4), st.sampled_from([0, 9999]))
def test_word_encoding_is_independent_of_cache_state(batches, max_bytes):
    cache = WordCache(bracketed, max_bytes)
    for texts in batches * 2:
        assert cache.describe_texts(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == list(map(expected, texts))


def test_cache_handles_hash_collisions_and_encodes_cached_word_once(monkeypatch):
    monkeypatch.setattr(words, "_SLOT_BITS", 8)
    cache_misses = []
    cache = WordCache(lambda found: cache_misses.extend(found) or bracketed(found))
    text = " ".join(f"{'x' * (n % 30)}{n}" for n in range(400))
    for _ in range(2):
        assert cache.describe_texts(pa.array([text])).to_pylist() == [expected(text)]
    assert cache_misses.count("x1") == 1


def test_slices_cover_batch_in_order_without_splitting_long_values():
    batch = pa.array(["", "x" * 3_000_000, None, *["y" * 400_000] * 6])
    slices = list(iter_batch_slices(batch))
    assert (
        len(slices) > 2
        and pa.concat_arrays([batch[row_slice] for row_slice in slices]) == batch
    )
    assert not list(iter_batch_slices(batch[:0]))
