import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm.word_table import WordCache

WORDS = st.builds(
    lambda length, suffix: b"w" * length + suffix,
    st.sampled_from([0, 1, 7, 30, 31, 32, 287]),
    st.sampled_from([b"", b"\x00", b"\x01", b"\xff", b"\x00\x00"]),
)


def result_of(word):
    return (word[-2:] + b"%d" % len(word)) * (len(word) % 3)


def look_up(cache, words):
    return cache.look_up(pa.array(words, pa.large_binary())).to_pylist()


def make_spy_word_table(memory_bytes):
    computed_words = []

    def compute(words):
        computed_words.extend(words)
        return pa.array(map(result_of, words), pa.binary())

    return WordCache(compute, result_bytes=6, memory_bytes=memory_bytes), computed_words


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(WORDS)), st.sampled_from([0, 200, 10_000]))
def test_results_are_independent_of_cache_state(batches, memory_bytes):
    cache, _ = make_spy_word_table(memory_bytes)
    for words in batches:
        assert look_up(cache, words) == list(map(result_of, words))


def test_each_word_is_computed_once():
    cache, computed_words = make_spy_word_table(1 << 20)
    look_up(cache, [b"a", b"", b"a"])
    look_up(cache, [b"", b"bc", b"a"])
    assert computed_words == [b"a", b"", b"bc"]


def test_cache_retains_active_entry_and_evicts_idle_entry():
    cache, computed_words = make_spy_word_table(0)
    for words in [b"a"], [b"a", b"b"], [b"a", b"c"], [b"d"], [b"d"]:
        look_up(cache, words)
    assert computed_words == [b"a", b"b", b"c", b"d"]
