"""Secrets among made-up credentials and look-alikes; none of the values was ever in use."""

import random
import re

from marketlab.llm.finding_examples import made_up_texts
from marketlab.llm.secret_findings import CANDIDATE, candidates, fit_forest, labelled_candidates, mask_secrets, secrets

SCHEMA = "doc_id long, text string, value string"


def made_up(n):
    random.seed(6)
    code = lambda k: "".join(random.choices("0123456789abcdef", k=k))
    rows = []
    for i in range(n):
        kind = i % 6
        text = [f'token = "{code(40)}"', f"password={code(18)}", f"at /var/log/app{i}/error2.txt today",
                f"card {random.randrange(10**15, 10**16)}", f"see release-2031-report{i}", "AKIA" + "".join(random.choices("ABCDEFG234567", k=16))][kind]
        rows.append((i, f"Ünder the tree, {text} and more words", "clash"))
    return rows


def test_secrets_are_told_from_look_alikes(spark):
    rows = made_up(600)
    found = secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {i: t for i, t, _ in rows}
    assert all(texts[r.id][r.start:r.start + len(r.value)] == r.value for r in found)
    assert {r.id for r in found if r.is_secret} == {i for i in texts if i % 6 in (0, 1, 5)}


def test_forest_removes_what_rules_keep(spark):
    known, held_out = (labelled_candidates(spark.createDataFrame(*made_up_texts(n, seed))) for n, seed in ((4000, 1), (1000, 2)))
    found = fit_forest(known)(held_out).selectExpr("label", "probability >= 0.5 as secret", "issued = 1 or named = 1 and stand_in = 0 and sentence = 0 as rule").collect()
    wrong_by_rule = sum(r.rule and not r.label for r in found)
    assert wrong_by_rule > 50 and sum(r.secret and not r.label for r in found) < wrong_by_rule / 4
    assert sum(r.secret == r.label for r in found) > 0.95 * len(found)


def test_other_labels_give_other_verdicts(spark):
    texts = spark.createDataFrame(*made_up_texts(2000))
    docs = spark.createDataFrame(made_up(60), SCHEMA)
    found = secrets(docs, labelled_candidates(texts.withColumn("label", 1 - texts["label"]))).collect()
    assert {r.id for r in found if r.is_secret} == {i for i in range(60) if i % 6 in (2, 3, 4)}


def test_candidates_in_odd_texts(spark):
    rows = [(1, None, None), (2, "", None), (3, "x" * 100000, None), (4, "a1b2c3d4 " * 3000, None), (5, "k=abcdefg1", None), (5, "k=abcdefg1", None)]
    found = candidates(spark.createDataFrame(rows, SCHEMA)).select("id", "start", "value").collect()
    pattern = re.compile(CANDIDATE.replace("*+", "*").replace("}+", "}"))
    expected = {(i, m.start(), m.group()) for i, t, _ in rows for m in pattern.finditer(t or "")}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_masked_texts_keep_everything_else(spark):
    rows = made_up(60) + [(900, None, None), (901, "plain", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    for r in masked.collect():
        before = next(t for i, t, _ in rows if i == r.doc_id)
        if r.doc_id < 60 and r.doc_id % 6 in (0, 1, 5):
            assert "[SECRET]" in r.text and r.text.endswith("and more words") and r.text.startswith("Ünder")
        else:
            assert r.text == before


def test_whole_secrets_of_every_kind_are_masked(spark):
    # Made up for the test: values, key forms and key blocks that were never in use.
    body = "\n".join("MIIEabcd+/" * 6 for _ in range(3))
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\nQm9n==\n-----END RSA PRIVATE KEY-----"
    secret = {1: ('password = "', "correcthorsebattery", '"'), 2: ("password=", "hunter2", ""), 3: ("password=", "Tr0ub4dor&3x", ","),
              4: ("use ", "ghp_" + "aB3" * 12, ""), 5: ("use ", "sk_live_" + "aB3" * 8, "."), 6: ("", block, ""),
              7: ('{"db1_password":"', "it's a long; way", '"}'), 8: ("PWD: ", "48151623", ""), 9: ("", block[:150], "")}
    plain = {20: "the secret: be kind to all", 21: "password = get_password() here", 22: "token = None here", 23: "tokens: 12000000 in all",
             24: "password=[SECRET] here", 25: "api_key: ${API_KEY} here"}
    rows = [(i, f"Ünder {a}{v}{b}" + (" and more" if i != 9 else ""), None) for i, (a, v, b) in secret.items()] + [(i, t, None) for i, t in plain.items()]
    rows += [(i + 1000, t, None) for i, t, _ in made_up(600)] + [(30, "pwd=a1 data1 a1", None), (31, "pwd=hunter2 then hunter2", None)]
    got = {r.doc_id: r.text for r in mask_secrets(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 1000").collect()}
    expected = {i: f"Ünder {a}[SECRET]{b}" + (" and more" if i != 9 else "") for i, (a, _, b) in secret.items()}
    assert got == {**expected, **plain, 30: "pwd=[SECRET] data1 a1", 31: "pwd=[SECRET] then [SECRET]"}


def test_nothing_to_find(spark):
    assert secrets(spark.createDataFrame([], SCHEMA)).count() == 0
    assert secrets(spark.createDataFrame([(1, "plain", None)], SCHEMA)).count() == 0
