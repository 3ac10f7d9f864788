"""All passwords, keys and tokens in these tests are fake."""

import random
import re
import time
from hashlib import sha256

import pytest

from tallyhouse.llm.queries import secret_digests, secret_spans
from tallyhouse.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    scan_secrets,
    score_name_sensitivity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    with_clashing_columns,
)
from tests.support import rows

# None of the three patterns matches this, so only the lexer can find it.
SECRET = "Zq7!rT4#mK9v"
ASSIGNMENT_TEMPLATES = [
    'db_password = "{}"',
    "self.apiKey: Optional[str] = '{}'",
    'private static final String SIGNING_KEY = "{}";',
    'var clientSecret string = "{}"',
    "authToken := `{}`",
    'static char passphrase[] = "{}";',
    "$config['smtp_pass'] = '{}';",
    "array('user' => 'root', 'pwd' => '{}')",
    '{{"host": "db", "password": "{}", "port": 5432}}',
    'curl -d "{{\\"client_secret\\": \\"{}\\"}}"',
    "database:\n  user: app\n  password: {}\n",
    "env:\n- name: DB_PASSWORD\n  value: {}\n",
    "export ACCESS_KEY={} && run",
    "spring.datasource.password={}",
    "DB_PASSWORD_PROD={}",
    "ENV ADMIN_PASSWORD {}",
    '#define WIFI_PASS "{}"',
    "mysql --user root --password {} shop",
    "<server><password>{}</password></server>",
    '<add key="ApiKey" value="{}" />',
    'url = "postgres://app:{}@db.invalid/shop"',
    'dsn = "Server=db;User Id=sa;Pwd={};"',
    'link = connect(host="db", password="{}")',
    'props.setProperty("db.password", "{}");',
    'source.setPassword("{}");',
    'value = os.getenv("SERVICE_TOKEN", "{}")',
    'password = os.getenv("X") or "{}"',
    'const secret = process.env.X || "{}";',
    'password = SecretStr("{}")',
    'credentials = """{}"""',
    'String password =\n    "{}";',
    '# Note: password = "{}"',
    'user, pwd = "Adm1n!user", "{}"',
    'def login():\n    (pwd, host) = ("{}",\n        "Db-7.internal!")',
    'pwd, _ := "{}", lookup(1, 2)',
    "const [user, apiKey] = [name, '{}'];",
    "my ($user, $pass) = ('Adm1n!user', '{}');",
    'connect(\n    host, port, pwd="{}", mode="Rw!7-fast", retries=3\n)',
    'connect(\n    host, pwd = "{}", retries = 3\n)',
    "CREATE USER app IDENTIFIED BY '{}';",
    "ALTER ROLE app WITH PASSWORD '{}';",
    "GET / HTTP/1.1\r\nAuthorization: Bearer {}\r\nAccept: */*",
    'curl -H "Authorization: Basic {}" shop.invalid',
    "It's 🙂 the user's password = '{}' in größe",
]
NON_SECRET_TEXTS = [
    "The secret: nobody ever asked.",
    "Here is the key: Kubernetes1.29 needs it.",
    'pwd = "change_me!"',
    'password = "<your password>"',
    'password = "********"',
    'password = ""',
    "password = ${DB_PASSWORD}",
    'password: "{{ vault_password }}"',
    "pwd = $OLDPWD",
    "pwd = user_input",
    "pwd = read_line(prompt)",
    'pwd = settings["x1y2z3w4"]',
    'if pwd == "Zq7!rT4#mK9v": pass',
    'password_file = "Zq7!rT4#mK9v"',
    'public_key = "Zq7!rT4#mK9v"',
    'tokenizer = "Zq7!rT4#mK9v"',
    '"RawTokenLexer": "pygments.lexers.special"',
    'HTTPPasswordMgr = "urllib2"',
    'author = "Zq7!rT4#mK9v"',
    'private_key = "/etc/ssl/server.pem"',
    'PWD_SETTING = PWD = "db.password"',
    'pwd = "Please enter it again"',
    'colour, pwd = "Zq7!rT4#mK9v", ask()',
    "user, pwd = read_login(path)",
    "Authorization: Bearer ${TOKEN}",
    "The secret: Basic training matters.",
    'colour = "Zq7!rT4#mK9v"; pwd = ask()',
    'a = "Zq7!rT4#mK9v"\na = ask()\npwd = a',
]
DATA_FLOW_CASES = {
    'a = "Zq7!rT4#"\nb = a\npwd = b': ["Zq7!rT4#"],
    'a = "Zq7!"; b = "rT4#"; other = "Mm5$kk22"; pwd = a + b': ["Zq7!", "rT4#"],
    'a, other, b = "Zq7!", "Mm5$kk22", "rT4#"\npwd = a + b': ["Zq7!", "rT4#"],
    'a = "Zq7!"; b = "rT4#"; pwd = a+b': ["Zq7!", "rT4#"],
    "$a = 'Zq7!'; $b = 'rT4#'; $pwd = $a . $b;": ["Zq7!", "rT4#"],
    'a = "Zq7!"\na += "rT4#"\nlogin(pwd=a)': ["Zq7!", "rT4#"],
    'a = ("Zq7!"\n     "rT4#")\npwd = f"{a}"': ["Zq7!", "rT4#"],
    'A=Zq7!\nB=rT4#\nPWD="$A${B}"': ["Zq7!", "rT4#"],
    'a = "old!Val1"\na = "Zq7!rT4#"\npwd = a': ["Zq7!rT4#"],
    'def login():\n    return open_link(pwd=Config.A)\nclass Config:\n    A = "Zq7!rT4#"': [
        "Zq7!rT4#"
    ],
    'table["a"] = "Zq7!rT4#"\npwd = table["a"]': ["Zq7!rT4#"],
    "shared: &a Zq7!rT4#\npwd: *a\n": ["Zq7!rT4#"],
    "[x]\na = Zq7!rT4#\npwd = %(a)s\n": ["Zq7!rT4#"],
    'a = "Zq7!rT4#"\nheaders = {"Authorization": "Bearer " + a}': ["Zq7!rT4#"],
}


def found(text):
    return [(span.kind, text[span.start : span.end]) for span in find_secrets(text)]


def brute_force_matches(text, whole_matches=False):
    """Return the matches of the three patterns using a character-by-character scan."""

    def skip_chars(pos, allowed):
        while pos < len(text) and text[pos] in allowed:
            pos += 1
        return pos

    def skip_quote(pos):
        return pos + (text[pos : pos + 1] in ('"', "'"))

    def match_assignment(start):
        for keyword in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if (
                candidate := text[start : start + len(keyword)]
            ).isascii() and candidate.lower() == keyword:
                pos = skip_chars(skip_quote(start + len(keyword)), " ")
                if text[pos : pos + 1] in (":", "="):
                    pos = skip_quote(skip_chars(pos + 1, " "))
                    return pos, skip_chars(
                        pos, upper_alnum + upper_alnum.lower() + "+/_.=-"
                    )
        return start, start

    def match_access_key(start):
        return start, (
            skip_chars(start, upper_alnum) if text.startswith("AKIA", start) else start
        )

    upper_alnum, spans = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", []
    matchers = [
        (match_assignment, 8),
        (match_access_key, 16),
        (lambda start: (start, skip_chars(start, "0123456789abcdef")), 32),
    ]
    for pattern_index, (matcher, min_length) in enumerate(matchers):
        pos = 0
        while pos < len(text):
            start, end = matcher(pos)
            spans += [(pos if whole_matches else start, pattern_index, end)] * (
                end - start >= min_length
            )
            pos = end if end > start else pos + 1
    return [
        (list(PATTERNS)[pattern_index], start, end)
        for start, pattern_index, end in sorted(spans)
    ]


def digest_row(doc_id, text, whole_matches=False):
    spans = brute_force_matches(text or "", whole_matches)
    counts = (
        sum(kind == pattern_name for kind, _, _ in spans) for pattern_name in PATTERNS
    )
    return (
        doc_id,
        *counts,
        sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest(),
    )


@pytest.mark.parametrize("syntax", ASSIGNMENT_TEMPLATES)
def test_detects_literal_in_each_syntax(syntax):
    assert [span for span in found(syntax.format(SECRET)) if span[0] != "assign"] == [
        ("literal", SECRET)
    ]


@pytest.mark.parametrize("text", NON_SECRET_TEXTS)
def test_ignores_non_secret_text(text):
    assert found(text) == []


@pytest.mark.parametrize("text", DATA_FLOW_CASES)
def test_detects_constants_propagated_to_sensitive_names(text):
    assert found(text) == [("propagated", literal) for literal in DATA_FLOW_CASES[text]]


def test_yaml_block_scalar_is_one_literal():
    key = "-----BEGIN PRIVATE KEY-----\n  bWFkZSB1cA==\n  -----END PRIVATE KEY-----"
    assert found(f"private_key: |\n  {key}\nport: 22\n") == [("literal", key)]


def test_literal_is_reported_only_when_it_extends_past_pattern_match():
    assert found('token = "abcd1234efgh"') == [("assign", "abcd1234efgh")]
    assert found('token = "abcd1234!efgh"') == [
        ("assign", "abcd1234"),
        ("literal", "abcd1234!efgh"),
    ]


def test_less_sensitive_names_require_higher_scoring_values():
    assert [
        score_name_sensitivity(name)
        for name in ("dbPassword", "X-Auth-Token", "key", "monkey")
    ] == [1, 0.9, 0.55, 0]
    assert [len(found(f'key = "{value}"')) for value in ("Enter1", SECRET * 2)] == [
        0,
        1,
    ]


def test_patterns_match_brute_force_on_random_texts(spark):
    fragments = [
        "passWord",
        "passwd",
        "SECRET",
        "ſecret",
        "toKen",
        "to\u212aen",
        "api_key",
        "apikey",
        '"',
        "'",
        " ",
        "=",
    ]
    fragments += [
        ":",
        "= ",
        "AKIA",
        "AKIA0123456789",
        "0123456789abcdef",
        "a",
        "/",
        "\n",
        "é",
        "🙂",
        "(",
        "${",
        "}",
        "\\",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    actual = rows(secret_digests(scan_secrets(documents(spark, enumerate(texts)))))
    assert [row[:5] for row in actual] == [
        digest_row(*document) for document in enumerate(texts)
    ]
    assert all(sum(row[column] for row in actual) > 50 for column in (1, 2, 3))
    for text, (*_, serialized_spans) in zip(texts, actual):
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", serialized_spans)
        ]
        assert [span for span in spans if span[0] in PATTERNS] == brute_force_matches(
            text
        )
        assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    "piece",
    [
        "pwd=",
        'pwd="',
        "a=a+a\npwd=a\n",
        "pwd=f(",
        "pwd=${",
        "pwd.",
        "a = ",
        "pwd=a + ",
        "://a:",
        "pwd: |\n ",
        "a+=1\n",
    ]
    + ["pwd, ", "a, pwd = a,\n", "a, pwd = ", "PASSWORD '"],
)
def test_scan_time_is_linear_on_repetitive_text(piece):
    def time_scan(repeats):
        start_time = time.process_time()
        find_secrets(f'a="{SECRET}"\n{piece * repeats}\npwd=a')
        return time.process_time() - start_time

    assert time_scan(5_000) < 25 * time_scan(500) + 0.2


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [f"token={'ab12' * 10} é pwd = '{SECRET}'.", "ab12" * 10, "nothing", None]
    redacted_df = scan_secrets(documents(spark, enumerate(texts)), mask="█")
    assert rows(redacted_df, "doc_id", "redacted") == list(
        enumerate(["token=█ é pwd = '█'.", "█", "nothing", ""])
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f"🙂 my_Token = 'AKIA{'X' * 12}'",
        f"passwd:{'ab12' * 8}",
        'token = "abcd1234!efgh"',
        "password = 1234567",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = [
        "assign:5:30,access:14:30",
        "assign:0:39,hex:7:39",
        "assign:0:17",
        "",
    ]
    literal_spans = ["", "", ",literal:9:22", "literal:11:18"]
    assert rows(
        secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    ) == [
        (doc_id, sha256(base.encode()).hexdigest(), base + literal_spans[doc_id])
        for doc_id, base in enumerate(pattern_spans)
    ]


def test_sample_corpus(spark, data_dir, sample_texts):
    result_df = secret_spans(spark, data_dir)
    actual = rows(result_df)
    expected = [
        digest_row(*document, whole_matches=True)
        for document in sorted(sample_texts.items())
    ]
    assert [row[:5] for row in actual] == expected
    assert any(row[5] for row in actual) and all(
        bool(row[5]) == any(row[1:4]) for row in actual
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_edge_case_rows(spark):
    long_text = (
        f'a = "{SECRET}"\n'
        + " ".join(generate_words(2, 400_000))
        + "\npwd = a\napi_token = a"
    )
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, "AKIA" + "X" * 12),
        (20, "AKIA" + "X" * 12),
    ]
    result_df = scan_secrets(
        with_clashing_columns(documents(spark, input_rows), "spans")
    )
    assert result_df.count() == len(input_rows)
    assert rows(result_df, "doc_id", "inline(spans)") == [
        (None, "propagated", 5, 17, "pwd", 0.95),
        *[(20, "access", 0, 16, None, None)] * 2,
    ]
    assert rows(scan_secrets(documents(spark, []))) == []
    with pytest.raises(ValueError):
        scan_secrets(documents(spark, []), min_score=0)
