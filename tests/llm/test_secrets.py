import inspect
import random
import re
import string

import pyspark.sql.functions

from trendlake.llm.secrets import candidates, find_secrets, redact_secrets, redacted, scan_secrets

# Made-up credentials.
KEY = "8f3KdLq0ZpXw7TnB2vYc"
ACCESS = "AKIA" + "Q7ZD" * 4
HEX = "04dbebab91ab85687d33eeaaf9ac699e"


def kinds(text):
    return [(kind, text[value:end]) for kind, _, end, value, _ in find_secrets(text)]


def test_known_forms():
    assert kinds(f'é Token = "{HEX}" and {ACCESS}.') == [("assign", HEX), ("hex", HEX), ("access", ACCESS)]
    assert kinds("password: short, AKIA123, abcdef012345") == []
    # The first match takes "secret" as its value, which is too short, and nothing may overlap it.
    assert kinds("token=secret:abcdefgh1") == []
    assert kinds("paſſword=abcdefghi API_KEY='abcdefghi'") == [("assign", "abcdefghi")]


def test_novel_strings_in_sensitive_places():
    assert kinds(f"Authorization: Bearer {KEY}") == [("novel", KEY)]
    assert kinds(f"some words and {KEY}") == []
    for plain in ("the token endpoint is /oauth/token_endpoint_v1", "credential created_at_2020-01-01", "password is hunter2hunter2hunter2hunter2"):
        assert kinds(plain) == []


def test_novel_strings_without_digits_or_of_few_characters():
    # Made-up keys.
    for key in ("qZxLwKdTnBvYcRpGmJhF", "XkQvZrWpLdTgHsNb", "Zq7Lw2Kd", "hV9xQz3TkW", "QwZkXvTjLp"):
        for word in ("Authorization: Bearer", "pwd is", "the credential"):
            assert kinds(f"Log in with {word} {key} and wait.") == [("novel", key)]
    assert redacted("pwd is Zq7Lw2Kd now") == "pwd is [secret] now"
    plain = "The password protects the application. A token authenticates the application to the server, and the server protects the password."
    assert kinds(plain) == []


def test_masks_leave_the_rest():
    assert redacted(f'a token = "{HEX}" b {ACCESS} c') == 'a token = "[secret]" b [secret] c'
    assert redacted("nothing here") == "nothing here"


def test_odd_documents(spark, documents, texts):
    assert scan_secrets(documents).where("size(secrets) > 0").count() == 0
    same = redact_secrets(documents)
    assert same.columns == documents.columns and same.exceptAll(documents).count() == 0 and same.count() == len(texts) + 1
    long = "word " * 50_000
    docs = spark.createDataFrame([(1, f"{long}secret={KEY} {long}")], "doc_id long, text string")
    assert [x.start for x in scan_secrets(docs).first().secrets] == [len(long)]
    assert not re.search(KEY, redact_secrets(docs).first().text)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_words_of_technical_prose_stay():
    """Of the strings after sensitive words in a library's descriptions, fewer than 1 in 200 are taken for secrets."""
    r = random.Random(1)
    texts = [inspect.getdoc(f) or "" for _, f in sorted(vars(pyspark.sql.functions).items()) if inspect.isfunction(f)]
    texts += [inspect.getdoc(m) or "" for _, c in inspect.getmembers(pyspark.sql, inspect.isclass) for _, m in inspect.getmembers(c, callable)]
    judged = reported = 0
    for words in (t.split(" ") for t in [*dict.fromkeys(texts)] * 3):
        at = r.randrange(len(words))
        text = " ".join([*words[:at], r.choice(["token", "credential", "the password"]), *words[at:]])
        judged += sum(1 for _ in candidates(text))
        reported += sum(kind == "novel" for kind, *_ in find_secrets(text))
    assert judged > 1000 and reported < 0.005 * judged
    plain = "Set the token bucket parameters with Kubernetes HorizontalPodAutoscaler, which reads the password for authentication."
    assert redacted(plain) == plain


def test_random_keys_are_found():
    """Made-up keys of 16 characters and more, after sensitive words of the same prose."""
    r = random.Random(2)
    kinds_of_letters = (string.ascii_letters + string.digits, string.ascii_letters, string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567")
    keys = ["".join(r.choice(letters) for _ in range(r.randint(16, 40))) for letters in kinds_of_letters for _ in range(100)]
    found = sum(("novel", key) in kinds(f"The client sends its credential {key} with each request to the server.") for key in keys)
    assert found >= 0.95 * len(keys)
    assert redacted("pwd=8f3KdLq0ZpXw7TnB2vYc") == "pwd=[secret]"


def test_known_forms_equal_plain_patterns():
    """On random text made of the patterns' own parts."""
    r = random.Random(3)
    parts = ["password", "PASSWD", "Secret", "token", "api_key", "APIkey", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEF0123", "abcdef0123456789", "x.y-z/", "é", "\n", "ſ", "K"]
    forms = [
        ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(1, 30)))
        plain = sorted((m.start(), n, m.end()) for n, (_, form, group, least) in enumerate(forms) for m in form.finditer(text) if len(m[group]) >= least)
        assert [(start, kind, end) for kind, start, end, *_ in find_secrets(text) if kind != "novel"] == [(start, forms[n][0], end) for start, n, end in plain], text
