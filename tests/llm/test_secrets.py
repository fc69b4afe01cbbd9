import random
import re
import string
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import secrets

# all values here are made up for the tests
HEX = "0123456789abcdef" * 2


def plain(text):
    found = [("assign", m) for m in re.finditer(
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [("access", m) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(((k, m.start(), m.end()) for k, m in found), key=lambda s: (s[1], secrets.KINDS.index(s[0])))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["Token", "api_key", "password", "=", ":", " ", '"', "AKIA", "ABCDEFGHIJKL", HEX, "a1b2c3d4", "é", "\n"]), max_size=12))
def test_patterns_equal_the_plain_expressions(parts):
    assert secrets.pattern_spans("".join(parts)) == plain("".join(parts))


def test_the_field_finds_keys_that_no_pattern_covers(documents):
    rng = random.Random(5)
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [f"note {i} token = {some('0123456789abcdef', 40)} end" for i in range(30)] + [f"call {rng.randrange(10**9, 10**10)} now" for _ in range(60)]
    field = secrets.learn(documents(texts + [None, ""]))
    keys = ["ghp_" + some(string.ascii_letters + string.digits, 36) for _ in range(20)]
    found = [secrets.find(f"see {key} here", field) for key in keys]
    assert sum(bool(every) for _, every in found) >= 18
    clean = ["order 4711 of 2024-03-01", "ring 5550123456 at ten", "from 10.20.30.40 again", "", None, "x" * 100_000, "1 " * 50_000]
    assert [secrets.find(t, field)[1] for t in clean] == [[]] * len(clean)


def test_the_field_finds_secrets_without_digits(documents):
    prose = "the internationally well-known Organisation: responsible-looking people and others, see chapter:introduction"
    field = secrets.learn(documents([f"{prose} {i}" for i in range(40)]))
    texts = ["pwd=CorrectHorseBattery", "my passphrase: correct-horse-staple", 'auth = "SilverMoonGarden" here']
    assert [[t[s:e] for _, s, e in secrets.find(t, field)[1]] for t in texts] == [["CorrectHorseBattery"], ["correct-horse-staple"], ["SilverMoonGarden"]]
    clean = [prose, "name: jean-claude-marie", "title=CorrectHorseBattery", "a JavaScript-based MacBook"]
    assert [secrets.find(t, field)[1] for t in clean] == [[]] * len(clean)


def test_time_grows_with_the_text_only(documents):
    field, started = secrets.learn(documents([])), time.monotonic()
    secrets.find("token=abcdefgh1 AB12cd34 " * 20_000, field)
    assert time.monotonic() - started < 60


def test_found_spans_of_the_patterns_stay(documents):
    field = secrets.learn(documents([]))
    text = f"password: abcdefgh1 {HEX}"
    base, every = secrets.find(text, field)
    assert [text[s:e] for _, s, e in base] == ["password: abcdefgh1", HEX]
    assert set(base) <= set(every)


def test_best_tags_equal_a_search_over_all():
    import itertools
    field = secrets.Field().fit(secrets._made_up_examples(3)[::9], rounds=2)
    for features, _ in [x for x in secrets._made_up_examples(4) if 1 < len(x[1]) < 6][:20]:
        scores, steps = field._scores(features), field.steps + field.allowed
        value = lambda tags: sum(scores[i, t] for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip(tags, tags[1:]))
        best = max(itertools.product(range(3), repeat=len(features)), key=value)
        assert abs(value(best) - value(field.decode(features))) < 1e-9
