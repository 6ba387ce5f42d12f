from ledgerloom.llm.bpe_tree import CACHED_BYTES, RunEncoder
from ledgerloom.llm.texts import once_per_worker


def test_a_result_is_built_once_for_each_key():
    built = []

    def build():
        built.append(len(built))
        return built[-1]

    assert [once_per_worker("made up", key, build) for key in ("a", "a", "b", "b", "a")] == [0, 0, 1, 1, 2]


def test_long_runs_are_forgotten_after_their_slice():
    class OneTokenEach:
        def encode(self, text, add_special_tokens):
            return type("Encoded", (), {"ids": [len(text)] * 2})  # so that no single token can part runs

        def encode_batch_fast(self, runs, add_special_tokens):
            return [type("Encoded", (), {"ids": [len(run)]}) for run in runs]

    encoder = RunEncoder(OneTokenEach(), decode=False)
    long = b"x" * (CACHED_BYTES + 1)
    for _ in range(2):
        ids, ends, _ = encoder.encode([b"ab " + long + b" " + long, b""])
        assert ids.tolist() == [2, len(long), len(long)] and ends.tolist() == [3, 3]
        assert set(encoder.seen) == {b"ab"}
