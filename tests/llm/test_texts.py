import random
import re
from collections import Counter

from sensorgrid.llm import quality_rules, secrets
from sensorgrid.llm.queries import quality_report

SPACE = r"[\x20\x09-\x0D]"


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(SPACE + "+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search("[^" + SPACE[1:], line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)) + "."


def test_text_counts_match_plain_python(documents):
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a b"), (4, "a b a b a b"), (5, "x\n\n x\nx\n$% é é"), (6, "a " * 30_000)]
    rows += [(10 + i, "\n".join(rng.choices([sentence(rng, 4) for _ in range(6)], k=12))) for i in range(20)]
    got = quality_rules.text_statistics(documents(rows)).drop("lang", "source").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_counts(text) for i, text in rows}


def test_outliers_go_and_ordinary_documents_stay(documents):
    rng = random.Random(4)
    good = [(i, "\n".join(sentence(rng, 9) for _ in range(rng.randint(8, 60))), None, "s") for i in range(200)]
    junk = [(1000 + i, " ".join(f"{w}$$$###%%%" for w in sentence(rng, 120).split()), None, "s") for i in range(30)]
    few = [(2000, junk[0][1], "fr", "s"), (2001, None, "fr", "s"), (2002, "too short", "fr", None)]
    few += [(2003, junk[1][1], None, "t"), (2004, good[0][1], "fr", "t"), (2005, good[1][1], None, "t")]
    kept = {r.doc_id: r.kept for r in quality_report(documents(good + junk + few)).collect()}
    assert all(kept[i] for i, *_ in good)
    assert not any(kept[i] for i, *_ in junk)
    # Groups too small for estimates of their own are judged by the wider pool.
    assert [kept[i] for i in range(2000, 2006)] == [False, False, False, False, True, True]
    assert quality_report(documents([])).count() == 0


def test_a_source_with_much_junk_loses_all_of_it(documents):
    # The junk is made up for this test.
    rng = random.Random(5)
    good = [(i, "\n".join(sentence(rng, 9) for _ in range(rng.randint(8, 60)))) for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}$$$###%%%" for w in sentence(rng, rng.randint(60, 300)).split())) for i in range(200)]
    kept = {r.doc_id for r in quality_report(documents(good + junk)).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_credentials_of_known_and_unknown_form_are_found(documents):
    # All keys are made up for this test.
    rng = random.Random(7)
    access, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    random_key = "".join(rng.choices(secrets.ENCODINGS["base64"], k=44))
    text = f"é token=ab: password = 'hunter22' {access} {digest} then {random_key} and some_long_function_name_in_a_text"
    ordinary = "/usr/share/documentation/Readme/usr/share/documentation/Readme/usr/share/documentation/Readme"
    rows = documents([(1, text), (2, None), (3, ""), (4, ordinary), (5, "secret:token :abcdef1")])
    found = {r.doc_id: r for r in secrets.find_secrets(rows).collect()}
    strings = lambda spans: [text[s.start : s.end] for s in spans]
    assert strings(found[1]["assign"]) == ["password = 'hunter22"]
    assert strings(found[1]["access"]) == [access]
    assert strings(found[1]["hex"]) == [digest]
    assert random_key in strings(found[1]["random"])
    assert not any("function" in s for s in strings(found[1]["random"]))
    for clean in (2, 3, 4, 5):
        assert not any(found[clean][kind] for kind in ("assign", "access", "hex", "random")), clean
    assert secrets.find_secrets(documents([])).count() == 0


def test_random_keys_are_found_beside_names_and_in_paths(documents):
    # All keys are made up for this test.
    rng = random.Random(8)
    key = "".join(rng.choices(secrets.ENCODINGS["base64"][:62], k=40))
    url_key, plain_key = key[:18] + "-" + key[18:] + "_x", key[:18] + "+" + key[18:] + "/x"
    texts = {
        f"PRIVATE_KEY={key}": key,
        f"https://example.org/get?sig={key}== now": key + "==",
        f"é /v1/user-files/{key}": key,
        f"/v1/user-files/{url_key}": url_key,
        f"/v1/user-{plain_key}": plain_key,
    }
    rows = documents([(i, text) for i, text in enumerate(texts)])
    found = {r.doc_id: r.random for r in secrets.find_secrets(rows).collect()}
    for i, (text, expected) in enumerate(texts.items()):
        assert expected in [text[s.start : s.end] for s in found[i]], text
    ordinary = documents([(i, f"/usr/share/user-files/documentation_of_{w}/read-me=some-long-option-name") for i, w in enumerate("abc")])
    assert not any(r.random for r in secrets.find_secrets(ordinary).collect())
