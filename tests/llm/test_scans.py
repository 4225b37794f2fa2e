import random
import re
import string
import textwrap
import uuid

from pyspark.sql import functions as F

from strata.llm.licenses import TEMPLATES, license_notices, telling_pairs, word_pairs
from strata.llm.secrets import base_spans, labelled_strings, randomness, secrets, train, written
from tests.llm.documents import documents, texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def best_dice(text):
    """Compares every run of words with every template."""
    found, pairs = {}, word_pairs(text)
    for name, template in TEMPLATES:
        wanted, telling = set(word_pairs(template)), telling_pairs(template)
        longest = int(len(word_pairs(template)) * 1.5)
        for i in range(len(pairs)):
            run, others = set(), 0
            for pair in pairs[i : i + longest]:
                run.add(pair)
                others += pair not in wanted
                shared = len(run & wanted)
                if telling <= run and (dice := 2 * shared / (shared + others + len(wanted))) >= 0.8:
                    found[name] = max(found.get(name, 0), dice)
    return found


def test_license_notices_equal_comparing_everything(spark):
    rng = random.Random(2)
    rows = [r for r in texts() if len(r[1] or "") < 5_000]
    for i in range(150):
        words = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["other", "the", "License,", "MIT"])
        notice = "".join(w.upper() + rng.choice([" ", "\n", "  "]) if i % 7 == 0 else w + " " for w in words)
        rows.append((1000 + i, f"walk, stone\n\n{notice}\n\nunder paper\n{notice[:60]}", "a"))
    rows += [(2000 + i, f"walk {template} under paper", "a") for i, (_, template) in enumerate(TEMPLATES)]
    want = {(i, name): round(dice, 9) for i, text, _ in rows for name, dice in best_dice(text or "").items()}
    found = {(r["doc_id"], r["license"]): round(r["dice"], 9) for r in license_notices(documents(spark, rows)).collect()}
    assert len(want) > 60 and found == want


def test_license_notices_within_sentences_and_comments(spark):
    """Names and notices are made up for the test."""
    full = next(text for name, text in TEMPLATES if name == "MIT" and text.startswith("Permission"))
    comment = "/*\n * Copyright 2021 Jane Doe\n *\n * " + "\n * ".join(textwrap.wrap(full, 60)) + "\n *\n * More terms follow.\n */\nint x;"
    want = {
        "Copyright 2021 Jane Doe. Released under the MIT License.": {"MIT"},
        "Photo by Jane Doe, 2021. Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
        comment: {"MIT"},
        "Licensed under the MIT License.": {"MIT"},
        "This project is licensed under the MIT License.": {"MIT"},
        "# SPDX-License-Identifier: Apache-2.0\nimport os": {"Apache-2.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": {"AGPL-3.0"},
        "MIT License\n\nCopyright 2021 Jane Doe": {"MIT"},
        "Under the ISC License.": {"ISC"},
        "Licensed under CC BY-NC-SA 4.0.": set(),
        "They met under the Mit bridge.": set(),
    }
    rows = license_notices(documents(spark, [(i, text, "a") for i, text in enumerate(want)])).collect()
    assert {text: {r["license"] for r in rows if r["doc_id"] == i} for i, text in enumerate(want)} == want
    assert {r["passage"] for r in rows if r["doc_id"] == 0} == {"Released under the MIT License."}


def expected_spans(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_fixed_patterns_equal_a_plain_scan(spark):
    """Credentials in these texts are made up for the test."""
    rng = random.Random(4)
    parts = ["token", "SECRET", "api_key", "apikey", ": ", "=", '"', "'", " ", "\n", "abc", "0123456789abcdef", "deadbeef", "AKIA", "ZX9",
             "QWERTY12", "😀", "é", "password", "a.b/c", "=="]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 60))), "a") for i in range(400)]
    rows += [(900, "token: token: abcdefgh", "a"), (901, "x" * 200_000 + " secret = hunter2hunter2", "a"), (902, None, "a"), (903, "", "a")]
    found = documents(spark, rows).select("doc_id", written(base_spans(F.coalesce("text", F.lit("")))).alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {i: expected_spans(text or "") for i, text, _ in rows}


def test_random_strings_are_told_from_identifiers(spark):
    """Keys are random strings made up for the test; identifiers join ordinary words."""
    rng = random.Random(6)
    words = "river stone light paper under seven number cloud walk source target column table reader window count first".split()
    prose = [(i, " ".join(rng.choices(words, k=200)) + " " + "_".join(rng.choices(words, k=4)), "a") for i in range(100)]
    ratios = train(labelled_strings(documents(spark, prose)))
    names = ["_".join(rng.choices(words, k=5)) for _ in range(150)] + ["".join(w.title() for w in rng.choices(words, k=5)) for _ in range(150)]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(300)]
    held_out = spark.createDataFrame([(s, s in keys) for s in names + keys], "value string, is_key boolean")
    right = held_out.where((randomness(F.col("value"), ratios) > 0.3) == F.col("is_key")).count()
    assert right >= 0.97 * held_out.count()
    text = f"see {names[0]} and {keys[0]}, token = {keys[1]}"
    row = secrets(documents(spark, [(1, text, "a")]), ratios).select(written(F.col("found"))).first()[0]
    at, assign = text.index(keys[0]), text.index("token")
    assert row == f"random:{at}:{at + 32},assign:{assign}:{len(text)}"


def test_paths_long_names_and_uuids_are_no_secrets(spark):
    """Names, UUIDs and keys are made up for the test; the model has seen none of them."""
    rng = random.Random(9)
    harmless = [
        "/usr/local/lib/python3/site-packages/pyspark", "com/example/service/impl/UserServiceImpl", "AbstractSingletonProxyFactoryBean",
        "MAX_CONCURRENT_CONNECTIONS_PER_HOST", "getElementsByClassNameAndAttribute", "my-awesome-kubernetes-deployment",
        "node_modules/webpack/lib/optimize/ChunkModuleIds", "2024-03-01-weekly-report-final", "0" * 23, "=" * 40, "-" * 30,
    ]
    uuids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(100)]
    harmless += uuids[:50] + [u.upper() for u in uuids[50:]]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=k)) for k in (20, 32, 40) for _ in range(50)]
    keys += ["".join(rng.choices("0123456789ABCDEF", k=32)) for _ in range(50)]
    rows = [(i, f"see {value} there", "a") for i, value in enumerate(harmless + keys)]
    found = secrets(documents(spark, rows), train(labelled_strings(documents(spark)))).where("size(found) > 0").collect()
    reported = {r["doc_id"] for r in found}
    assert not [value for i, value in enumerate(harmless) if i in reported]
    assert len(reported) >= 0.9 * len(keys)


def test_license_notices_in_long_files_and_related_licenses(spark):
    """The files are made up for the test: one of many notices, each with a changed word, and both BSD licences."""
    notice = next(text for name, text in TEMPLATES if name == "MIT" and text.startswith("Permission"))
    notice = notice.replace("furnished", "given")
    long = "".join(f"Copyright 2021 Holder {i}\n{notice}\n\n" for i in range(2_200))
    conditions = (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    )
    third = (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    )
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    texts = [long, f"2. {conditions}\n\n{disclaimer}", f"2. {conditions}\n\n3. {third}\n\n{disclaimer}"]
    rows = license_notices(documents(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert len(long) > 1_000_000
    assert sorted((r["doc_id"], r["license"]) for r in rows) == [(0, "MIT"), (1, "BSD-2-Clause"), (2, "BSD-3-Clause")]
    assert next(r["passage"] for r in rows if r["doc_id"] == 0) == notice
