"""Replacing personal numbers, dates and addresses in texts by pseudonyms of the same format.

Each value goes through a keyed Feistel permutation of all values of its
format. So a card number becomes another valid card number and a date another
date, different values stay different, and the same value gets the same
pseudonym in every document, which keeps documents linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.syncmers import let

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?<!\d)(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)"
_DAY, _MONTH = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])"
YEAR_LAST = r"(?<![\d./-])(?:" + "|".join(
    rf"(?:{_DAY}{s}{_MONTH}|{_MONTH}{s}{_DAY}){s}(?:19|20)\d\d" for s in (r"\.", "/", "-")) + r")(?!\d)"
ABROAD = r"(?<![\w+])(?:\+(?!\d+\.\d+(?![\d.]))[1-9]|00[1-9]\d{0,2}[ -]\d)(?:[ ().-]{0,3}\d){7,13}(?!\d)"
AT_HOME = r"(?<!\d)0(?:\d(?:[ .-]\d\d){4}|\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5})(?!\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
CARD = r"(?<!\w)\d(?:[ -]?\d){12,}+(?!\w)"  # may hold other numbers before and after the card
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, YEAR_LAST, ABROAD, PHONE, AT_HOME, SOCIAL, CARD))
ROUNDS = 6
ERA_DAYS = 73_000  # dates are permuted within eras of about 200 years from 1900 on


def _number(key: str, step: int, *values: Column) -> Column:
    """A number that depends on the key, the step and all values (the Feistel round function)."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(step)), *values), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute_number(value: Column, left: int, right: int, key: str) -> Column:
    """Permute whole numbers from 0 to ``left`` * ``right`` - 1."""
    pair = F.struct(F.floor(value / right).cast("long").alias("l"), F.pmod(value, F.lit(right)).cast("long").alias("r"))
    for step in range(0, ROUNDS, 2):
        pair = let(pair, lambda p, s=step: F.struct(F.pmod(p["l"] + _number(key, s, p["r"]), F.lit(left)).alias("l"), p["r"].alias("r")))
        pair = let(pair, lambda p, s=step: F.struct(p["l"].alias("l"), F.pmod(p["r"] + _number(key, s + 1, p["l"]), F.lit(right)).alias("r")))
    return let(pair, lambda p: p["l"] * right + p["r"])


def _shift(text: Column, by: Column, key: str, step: int) -> Column:
    """Move each letter or digit of ``text`` within its kind, by amounts that depend on ``by``."""
    def moved(char: Column, i: Column) -> Column:
        code = F.ascii(char)
        for first, size in (("0", 10), ("A", 26), ("a", 26)):
            low = ord(first)
            new = F.char(F.pmod(code - low + _number(key, step, by, i), F.lit(size)) + low)
            char = F.when(code.between(low, low + size - 1), new).otherwise(char)
        return char
    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(text: Column, key: str) -> Column:
    """Permute all texts that have letters, digits and other characters in the same places."""
    half = F.floor(F.length(text) / 2).cast("int")
    pair = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))
    for step in range(0, ROUNDS, 2):
        pair = let(pair, lambda p, s=step: F.struct(_shift(p["l"], p["r"], key, s).alias("l"), p["r"].alias("r")))
        pair = let(pair, lambda p, s=step: F.struct(p["l"].alias("l"), _shift(p["r"], p["l"], key, s + 1).alias("r")))
    return let(pair, lambda p: F.concat(p["l"], p["r"]))


def with_check_digit(number: Column) -> Column:
    """The digits of ``number`` followed by their Luhn check digit."""
    total = F.aggregate(F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 0, F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).otherwise(d.cast("int"))), F.lit(0).cast("long"), lambda a, d: a + d)
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def permute_day(day: Column, key: str) -> Column:
    """Permute days, counted from 1900 on. Early days of a month (up to the 12th) and later ones stay among themselves.

    So in a date like 31.12.1980 the order of day and month stays readable.
    """
    def early(n):
        return F.dayofmonth(_date(n)) <= 12

    def moved(n):
        era = F.floor(n / ERA_DAYS) * ERA_DAYS
        return era + permute_number(n - era, 250, 292, key)
    # Two of five days are early, so 64 steps suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved(day), lambda m, _: F.when(early(m) == early(day), m).otherwise(moved(m)))


def _date(day: Column) -> Column:
    return F.date_add(F.lit("1900-01-01").cast("date"), day.cast("int"))


def permute_date(value: Column, key: str) -> Column:
    """Permute a date in numbers and write it in its own way; without a valid date the value stays.

    The year comes first or last. If it comes last, the month is first only if the second number cannot be one.
    """
    parts, mark = [F.get(F.split(value, "[./-]"), F.lit(i)) for i in range(3)], F.regexp_extract(value, "[./-]", 0)
    year_first = F.length(parts[0]) == 4
    month_first = ~year_first & (parts[1].cast("int") > 12)
    day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
    month = F.when(month_first, parts[0]).otherwise(parts[1])
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    date = F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")

    def written(n):
        def number(x):
            return F.when(F.length(value) == 10, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))
        d, m, y = number(F.dayofmonth(_date(n))), number(F.month(_date(n))), F.year(_date(n)).cast("string")
        return F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))
    day_number = F.datediff(date, F.lit("1900-01-01").cast("date")).cast("long")
    return let(day_number, lambda n: F.when(n.isNotNull(), let(permute_day(n, key), written)).otherwise(value))


def dressed(digits: Column, like: Column) -> Column:
    """``digits`` with the separators that stand between the digits of ``like``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(like, ""), start, lambda done, char: F.when(char.between("0", "9"), F.struct(
        F.concat(done["text"], F.substring(digits, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["at"].alias("at"))), lambda done: done["text"])


def permute_digits(value: Column, key: str) -> Column:
    """Permute the digits of a number; how it is grouped changes nothing about them."""
    return dressed(permute_text(F.regexp_replace(value, r"\D", ""), key), value)


CARD_GROUPS = r"^\d{13,19}$|^\d{4}(\D\d{4,6})+(\D\d{1,5})?$"  # how card numbers are usually written


def replace_cards(value: Column, key: str) -> Column:
    """Replace card numbers in a run of digit groups, from left to right, the longest valid one at each group.

    If the run has a valid number that is grouped as on cards, only such numbers count, else those of any grouping.
    """
    def card_at(parts, i, shape):
        """The longest valid number of whole groups from group ``i`` on, as (rank, groups, text)."""
        def reading(n):
            text = F.regexp_replace(F.array_join(F.slice(parts, i + 1, n), ""), "[ -]$", "")
            digits = F.regexp_replace(text, r"\D", "")
            valid = F.length(digits).between(13, 19) & F.rlike(text, shape) & F.call_function("luhn_check", digits)
            return F.when(valid, F.struct((-n).alias("rank"), n.alias("groups"), text.alias("text")))
        return F.array_min(F.transform(F.sequence(F.lit(1), F.least(F.size(parts) - i, F.lit(19))), reading))  # a card has at most 19 digits

    def new_card(text):
        digits = F.regexp_replace(text, r"\D", "")
        return dressed(let(permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key), with_check_digit), text)

    def replaced(parts, shape):
        """Every group with the text that takes its place; groups that a card has used up become empty."""
        def choose(chosen, i):
            free = i >= F.coalesce(F.array_max(F.transform(chosen, lambda c: c["end"])), F.lit(0))
            card = F.when(free, card_at(parts, i, shape))
            return let(card, lambda c: F.when(c.isNull(), chosen).otherwise(F.array_append(chosen, F.struct(
                i.alias("start"), (i + c["groups"]).alias("end"), c["text"].alias("text")))))
        none = F.array().cast("array<struct<start: int, end: int, text: string>>")
        cards = F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), none, choose)

        def put(cards):
            new = F.transform(cards, lambda c: F.struct(c["start"].alias("start"), F.concat(
                new_card(c["text"]), F.regexp_extract(F.get(parts, c["end"] - 1), "[ -]?$", 0)).alias("text")))
            left = F.filter(F.transform(parts, lambda part, i: F.when(~F.exists(cards, lambda c: (c["start"] <= i) & (i < c["end"])), F.struct(
                i.alias("start"), part.alias("text")))), lambda part: part.isNotNull())
            return F.array_join(F.transform(F.array_sort(F.concat(left, new)), lambda part: part["text"]), "")
        return let(cards, put)

    def of(parts):
        usual = F.exists(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: card_at(parts, i, F.lit(CARD_GROUPS)).isNotNull())
        return let(F.when(usual, CARD_GROUPS).otherwise(""), lambda shape: replaced(parts, shape))
    return let(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), of)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one detected value; numbers that fail their check stay as they are."""
    octets = F.split(value, r"\.")
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o.cast("long"))
    at = F.instr(value, "@")
    country = F.regexp_extract(value, r"^(\+\d{1,3}[ .-]?|00[1-9]\d{0,2}[ -])?", 0)
    return (
        F.when(at > 0, F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value))))
        .when(value.rlike(f"^(?:{ADDRESS})$"), let(permute_number(address, 1 << 16, 1 << 16, key), lambda n: F.concat_ws(
            ".", *(F.pmod(F.shiftright(n, s), F.lit(256)) for s in (24, 16, 8, 0)))))
        .when(value.rlike(f"^(?:{DATE}|{YEAR_LAST})$"), permute_date(value, key))
        .when(value.rlike(f"^(?:{ABROAD}|{PHONE}|{AT_HOME}|{SOCIAL})$"), let(country, lambda c: F.concat(
            c, permute_digits(F.substring(value, F.length(c) + 1, F.length(value)), key))))
        .otherwise(replace_cards(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Every row with personal values replaced in its text, and their number as ``n_pseudonyms``.

    Found are e-mail addresses (the part before ``@`` is replaced), internet
    addresses, dates in numbers, telephone and social security numbers, and card
    numbers with a right check digit, also among other numbers. One card number or date gets
    one pseudonym, however it is written. NULL texts stay NULL; texts without such
    values stay as they are; an existing column ``n_pseudonyms`` is replaced. Repeated rows
    give repeated results and an empty table an empty one.
    Whoever has ``key`` can undo the permutation, so keep it secret; without one the job stops.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    docs = docs.withColumn("n_pseudonyms", F.lit(0)).withColumn("found_values", F.when(text.rlike(PERSONAL), found))
    docs = docs.withColumn("new_values", F.transform("found_values", lambda v: pseudonym(v, key)))
    changed = F.array_join(F.transform(F.arrays_zip(F.split(text, PERSONAL, -1).alias("gap"), F.col("new_values").alias("value")),
                                       lambda z: F.concat(z["gap"], F.coalesce(z["value"], F.lit("")))), "")
    count = F.size(F.filter(F.arrays_zip(F.col("found_values").alias("old"), F.col("new_values").alias("new")), lambda z: z["old"] != z["new"]))
    return docs.withColumns({
        text_column: F.when(F.col("found_values").isNotNull(), changed).otherwise(text),
        "n_pseudonyms": F.when(F.col("found_values").isNotNull(), count).otherwise(0)}).drop("found_values", "new_values")
