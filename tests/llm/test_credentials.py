import random
import string

from quarry.llm.automata import Automaton
from quarry.llm.credentials import find_secrets, known_spans, learn

# All credentials in these tests are made up.
RNG = random.Random(3)


def made_up_key() -> str:
    return "zk_" + "".join(RNG.choices(string.ascii_letters + string.digits, k=24))


def word(least=12) -> str:
    return "".join(RNG.choice(["the", "an", "ing", "er", "tion", "ou", "re", "st"]) for _ in range(8))[:RNG.randint(least, 20)]


def test_patterns_find_what_they_name_and_nothing_shorter():
    text = ("Password: hunter2 API_KEY = 'abcdefghijkl' é secret=short token==a/b+c.d-e_f=g ſecret=abcdefghijklmn "
            "AKIA" + "Z" * 14 + " AKIA" + "Z" * 13 + " 0123456789abcdef 0123456789abcde 0123456789ABCDEF")
    assert [(kind, text[start:end]) for kind, start, end, _ in known_spans(text)] == [
        ("assign", "API_KEY = 'abcdefghijkl"), ("assign", "token==a/b+c.d-e_f=g"), ("access", "AKIA" + "Z" * 14),
        ("hex", "0123456789abcdef")]


def test_automaton_tells_a_format_from_words_and_sums_to_one():
    keys, words = Automaton([made_up_key() for _ in range(300)]), Automaton([word() for _ in range(300)])
    for _ in range(200):
        key, plain = made_up_key(), word()
        assert keys.likelihood(key) > words.likelihood(key)
        assert keys.likelihood(plain) < words.likelihood(plain)
    # Over all strings of a two-letter language, the probabilities are at most one.
    small = Automaton(["+", "+-", "+-+-", "-"] * 50)
    strings = [""]
    total = 0.0
    for _ in range(12):
        total += sum(2.718281828 ** small.likelihood(s) for s in strings)
        strings = [s + c for s in strings for c in "+-"]
    assert 0.95 < total <= 1.01


def test_held_out_secrets_without_their_context(spark):
    labelled = [f"{word()} token = \"{made_up_key()}\" {word()} {word()}" for _ in range(150)]
    bare = [f"é {word()} {made_up_key()} {word()}" for _ in range(100)]
    clean = [f"{word()} {word()} {word()}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(labelled + bare + clean)), "secrets long, text string")
    rows = sorted(find_secrets(docs).collect(), key=lambda r: r.doc.secrets)
    assert len(rows) == 550
    assert all([s.kind for s in r.secrets] == ["assign"] for r in rows[:150])
    hits = sum([r.doc.text[s.start:s.end] for s in r.secrets] == [r.doc.text.split()[2]] for r in rows[150:250])
    assert hits >= 95
    assert sum(bool(r.secrets) for r in rows[250:]) <= 3


def test_secrets_in_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x " * 100_000 + "f" * 16)], "doc_id long, text string")
    rows = {(r.doc.doc_id, tuple(map(tuple, r.secrets))) for r in find_secrets(docs).collect()}
    assert rows == {(1, ()), (2, ()), (None, (("hex", 200_000, 200_016, "f" * 16),))}
    assert find_secrets(docs.limit(0)).count() == 0
    assert learn({"hex": ["0" * 16]}, []).score("0" * 16) < 0
