"""Pseudonyms, shards and benchmark leaks. All personal data and credentials here are made up for the tests."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.llm.decontamination import drop_contaminated, find_leaks
from stayflow.llm.pseudonyms import permuted, permuted_digits, pseudonymise
from stayflow.llm.sharding import assign_shards, jump_hash, write_shards


def replaced(texts, values, key="k"):
    rows = pseudonymise(texts(list(enumerate(values))), key=key).orderBy("doc_id").collect()
    return [r.text for r in rows]


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def test_formats_stay_and_equal_values_stay_linked(texts):
    card, spaced, phone, ip, date, number, mail, secret = replaced(texts, [
        "pay 4111111111111111!", "4111 1111 1111 1111 4111111111111111", "+1 (743) 555-3824.", "152.143.123.131###", "on 1987-02-28", "123-45-6789",
        "hein.19@mail5.example.com", "token = \"f33e61083db5dbdf4bd2369d2f80176e57f7fda2\""])
    digits = card[4:20]
    assert card[:4] == "pay " and card[20:] == "!" and luhn(digits) and digits[0] == "4" and digits != "4" + "1" * 15
    assert spaced == f"{digits[:4]} {digits[4:8]} {digits[8:12]} {digits[12:]} {digits}"
    assert phone[:4] == "+1 (" and phone[7:9] == ") " and phone[12] == "-" and phone != "+1 (743) 555-3824."
    assert all(0 <= int(x) < 256 for x in ip[:-3].split(".")) and ip.endswith("###") and ip[:-3] != "152.143.123.131"
    assert date[:3] == "on " and date != "on 1987-02-28" and 1900 <= int(date[3:7]) < 2100
    assert number[3] == number[6] == "-" and number != "123-45-6789"
    assert mail.endswith("@mail5.example.com") and mail[4] == "." and mail[:7] != "hein.19"
    assert secret[:9] == "token = \"" and len(secret) == 50 and "f33e61" not in secret
    assert replaced(texts, ["pay 4111111111111111!"]) == [card] != replaced(texts, ["pay 4111111111111111!"], "other")


def test_short_texts_with_one_value_are_not_skipped(texts):
    values = ["Appelez le +33 6 12 34 56 78 demain.", "41 11-11 11-11 11-11 11", "a@example.com", "1.2.3.4", "1987-02-28", "123-45-6789", "(743) 555-3824", "key=" + "abcdef" * 6]
    assert all(a != b for a, b in zip(replaced(texts, values), values))


def test_cards_are_found_among_other_digits(texts):
    card, amex = (t for t in replaced(texts, ["4111 1111 1111 1111", "3782 822463 10005"]))
    assert card != "4111 1111 1111 1111" and amex != "3782 822463 10005"
    whole = card.replace(" ", "")
    around = ["{} 12/27", "{} 123", "12/27 {}", "2027 {} 123", "no. 7 {} 1234 5", "{0} {0} 99"]
    assert replaced(texts, [a.format("4111 1111 1111 1111") for a in around]) == [a.format(card) for a in around]
    assert replaced(texts, [a.format("4111111111111111") for a in around]) == [a.format(whole) for a in around]
    assert replaced(texts, ["3782 822463 10005 1234"]) == [f"{amex} 1234"]
    long = "6304 5060 0000 0000 00"  # 19 digits with the last one, which is the check digit
    last = next(d for d in "0123456789" if luhn(long.replace(" ", "") + d))
    assert replaced(texts, [f"{long}{last}"])[0][:19] != long[:19]


def test_secrets_are_found_in_either_case(texts):
    secret = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2"
    lower, upper, mixed = replaced(texts, [f"token = {secret}", f"TOKEN = {secret.upper()}", f"Api_Key: {secret[:20]}{secret[20:].upper()}"])
    assert lower != f"token = {secret}" and upper == lower.upper()
    assert mixed[:9] == "Api_Key: " and len(mixed) == 49 and mixed[9:29] != secret[:20] and mixed[29:] != secret[20:].upper()
    assert mixed[9:29].islower() and mixed[29:].isupper()


def test_dates_are_written_as_before(texts):
    iso, dots, slashes, dashes, short = replaced(texts, ["1985-03-12", "am 12.03.1985.", "le 12/03/1985, puis", "12-03-1985", "2.3.1985"])
    year, month, day = iso.split("-")
    assert iso != "1985-03-12" and (dots, slashes, dashes) == (f"am {day}.{month}.{year}.", f"le {day}/{month}/{year}, puis", f"{day}-{month}-{year}")
    assert short == ".".join(str(int(x)) for x in reversed(replaced(texts, ["1985-03-02"])[0].split("-")))
    american = [f"{m:02}/{d}/{y}" for y in (1985, 2010) for m in (1, 6, 12) for d in range(13, 31)]
    got = replaced(texts, american)
    assert len(set(got)) == len(american) and all(1 <= int(g[:2]) <= 12 < int(g[3:5]) for g in got) and not set(got) & set(american[:1])
    same = ["31.02.1985", "25/25/1985", "version 1.2.3.1985", "12.03/1985"]
    assert replaced(texts, same) == same


def test_what_is_not_valid_stays(texts):
    same = ["", None, "no data at all", "4111111111111112", "999.1.1.1", "version 2.0.", "on 1987-02-29", "666-12-1234", "1 2 3", "x" * 100_000 + " 17"]
    assert replaced(texts, same) == same


def test_the_network_is_a_permutation(spark):
    pair = permuted(F.floor(F.col("id") / 61), F.col("id") % 61, (17, 61), "k", "t")
    assert spark.range(17 * 61).select(pair.alias("p")).where("p.l between 0 and 16 and p.r between 0 and 60").distinct().count() == 17 * 61
    digits = permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t")
    assert spark.range(1000).select(digits.alias("d")).where("length(d) = 3").distinct().count() == 1000


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(20_000).select(*[jump_hash(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 16, 17)]).collect()
    assert all(r.s1 == 0 and r.s17 in (r.s16, 16) and r.s7 == (r.s16 if r.s16 < 7 else r.s7) for r in rows)
    for n in (7, 16, 17):
        sizes = Counter(r[f"s{n}"] for r in rows)
        assert len(sizes) == n and max(sizes.values()) < 1.15 * 20_000 / n
    assert sum(r.s17 == 16 for r in rows) == pytest.approx(20_000 / 17, rel=0.15)


def test_slots_have_no_gaps(texts, tmp_path):
    rows = [(i % 400, f"é{i % 7}") for i in range(600)] + [(None, None), (None, None), (999, "")]
    got = assign_shards(texts(rows)).collect()
    assert len(got) == len(rows)
    for shard in range(16):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}
    write_shards(texts(rows), str(tmp_path / "out"))
    back = texts(rows).sparkSession.read.parquet(str(tmp_path / "out"))
    assert back.count() == len(rows) and back.select("shard").distinct().count() == 16


def test_leaks_are_found_by_containment(spark, texts):
    item = " ".join(f"item{i}" for i in range(40))
    filler = " ".join(f"filler{i % 900}" for i in range(20_000))
    part = " ".join(item.split()[:37])  # 33 of 36 shingles
    half = " ".join(item.split()[:20])
    rows = [(1, f"{filler} {item.upper()}, {filler}"), (2, item.replace(" ", "\n")), (3, f"{filler}. {part}"), (4, half), (5, filler), (6, None), (7, ""), (8, "a b c"),
            (1, f"{filler} {item.upper()}, {filler}")]
    benchmark = spark.createDataFrame([(10, item), (11, "a b c"), (12, None), (13, "quite another text of six words"), (10, item)], "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id, round(r.containment, 3)) for r in find_leaks(texts(rows), benchmark).collect())
    assert found == sorted([(1, 10, 1.0)] * 4 + [(2, 10, 1.0)] * 2 + [(3, 10, round(33 / 36, 3))] * 2)
    documents = texts(rows)
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7, 8]
    assert find_leaks(texts(rows), benchmark.where("item_id > 99")).count() == 0
