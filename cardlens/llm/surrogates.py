"""Replaces personal data by surrogates of the same kind and form.

Emails, addresses of computers, phone, card and bank account numbers, and names that follow a
form of address are found by pattern, and so are other mentions of these names in
the same text; people who are never addressed by a title are not found. Every distinct value gets one surrogate,
made from a secret key, so mentions of the same person still agree across the
corpus. Surrogates are checked against each other and against the real values;
those that clash are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import stored


#: Forms of address before a name, by the gender that they tell.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "г-жа", "госпожа"),
    "m": ("Mr", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "г-н", "господин"),
    "x": ("Dr", "Prof"),
}
TITLE = "(?:" + "|".join(t for own in TITLES.values() for t in own) + r")\.?\x20"
#: A name, without the ending of a possessive.
NAME = r"\p{Lu}(?:(?!['’]s?(?!\p{L}))[\p{L}'’-]){1,30}"
INITIALS = r"\p{Lu}\.?(?:\p{Lu}\.)?(?:\p{Lu}\.)?\x20"
#: Up to three names or initials before a name; written out, as a look-behind takes no repeated group.
EARLIER = rf"(?:\p{{Lu}}[\p{{L}}'’-]{{1,30}}\x20|{INITIALS})?" * 3
#: Patterns of personal data. Each is tried only where a token begins.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[\x20.-]?)?\(\d{2,4}\)[\x20.-]?\d{3,4}[\x20.-]?\d{3,4}(?!\w)|(?<![\w+])\+\d(?:[\x20.-]?\d){6,14}(?!\w)|(?<![\w-])\d{3}-\d{2,3}-\d{4}(?![\w-])"
PHONE += r"|(?<![\w.+-])(?:1[\x20.-])?\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]|\.\d)|(?<![\w.+-])0\d(?:[\x20.-]\d{2}){4}(?![\w-]|[\x20.]\d)"
CARD = r"(?<![\w-])\d(?:[\x20-]?\d){12,18}(?![\w-])"
#: International bank account numbers, whole or in groups of four.
ACCOUNT = r"(?<![\w-])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![\w-])"
PERSON = rf"(?=\p{{Lu}})(?<=(?<!\p{{L}}){TITLE}{EARLIER}){NAME}"
BARE = rf"(?<!\p{{L}}){NAME}"
PERSONAL = "|".join((EMAIL, ADDRESS, PHONE, CARD, ACCOUNT, PERSON))

LETTERS = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
ENDINGS = {"latin": {"given_f": "na", "given_m": "n", "given_x": "ri", "surname": "sen"},
           "cyrillic": {"given_f": "на", "given_m": "н", "given_x": "ри", "surname": "енко"}}


def _drawn(letters: str, *seed) -> Column:
    """A letter chosen by a hash of ``seed``."""
    return F.substr(F.lit(letters), (F.pmod(F.xxhash64(*seed), F.lit(len(letters))) + 1).cast("int"), F.lit(1))


def _like(value: Column, seed: Column) -> Column:
    """``value`` with each letter and digit replaced by another of its script and case."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    return F.array_join(F.transform(chars, lambda c, i: (
        F.when(c.rlike("[0-9]"), _drawn("0123456789", seed, i)).when(c.rlike("[а-яё]"), _drawn("абвгдежзиклмнопрстуфхцчшэюя", seed, i))
        .when(c.rlike(r"\p{L}"), _drawn("abcdefghijklmnopqrstuvwxyz", seed, i)).otherwise(c))), "")


def _card(value: Column, seed: Column) -> Column:
    """A card number of the same length and first digit with a valid check digit."""
    body = F.concat(F.substr(value, F.lit(1), F.lit(1)), _like(F.substr(value, F.lit(2), F.length(value) - 2), seed))
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(c == "", 0).otherwise(
        F.when(i % 2 == 0, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.try_to_number(c, F.lit("9")).cast("int")))
        .otherwise(F.try_to_number(c, F.lit("9")).cast("int"))))
    return F.concat(body, F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))), F.lit(10)).cast("string"))


def _account(value: Column, seed: Column) -> Column:
    """An account number of the same country and form with valid check digits."""
    country, body = F.substr(value, F.lit(1), F.lit(2)), _like(F.substr(value, F.lit(5)), seed)
    # Letters count as 10 to 35; the country and its check digits, here 00, come last.
    numbers = F.transform(F.filter(F.split(F.concat(body, country, F.lit("00")), ""), lambda c: c != ""),
                          lambda c: F.position(c, F.lit("0123456789abcdefghijklmnopqrstuvwxyz")) - 1)
    rest = F.aggregate(numbers, F.lit(0), lambda a, n: F.pmod(a * F.when(n > 9, 100).otherwise(10) + n, F.lit(97)))
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The replacement of a value, in its plain form (see ``_mentions``).

    Names and emails grow with each further attempt, so there are always enough.
    """
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, attempt.cast("string")), 256)
    domain = F.substring_index(value, "@", -1)
    ending = F.regexp_extract(domain, r"(\.[^.]+)$", 1)
    host = F.substr(domain, F.lit(1), F.length(domain) - F.length(ending))
    octets = F.concat_ws(".", *(F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1 for i in range(4)))
    names = F.lit("")
    for script, (consonants, vowels) in LETTERS.items():
        stem = F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.concat(*(
            _drawn(letters, seed, 2 * i + j) for j, letters in enumerate((consonants, vowels))))), "")
        ends = F.coalesce(*(F.when(kind == k, F.lit(e)) for k, e in ENDINGS[script].items()), F.lit(""))
        names = F.when(value.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~value.rlike(r"\p{IsCyrillic}"),
                       F.concat(stem, ends)).otherwise(names)
    return (F.when(kind == "email", F.concat(_like(F.concat(
                F.substring_index(value, "@", 1), F.repeat(F.lit("x"), attempt)), seed), F.lit("@"), _like(
                host, F.sha2(F.concat_ws("\0", F.lit(key), domain), 256)), ending))
            .when(kind == "address", octets).when(kind == "card", _card(value, seed))
            .when(kind == "account", _account(value, seed))
            .when(kind == "phone", _like(value, seed)).otherwise(names))


def _mentions(texts: DataFrame) -> DataFrame:
    """Add ``gaps`` (the text around mentions) and ``found``: each mention, its kind and plain form.

    The plain form has no case and, for numbers, no separators.
    """
    def described(shown: Column, i: Column) -> Column:
        before, after = F.get("gaps", i), F.get("gaps", i + 1)
        gender = F.coalesce(*(F.when(before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.?\x20$"), F.lit(f"given_{g}"))
                              for g, titles in TITLES.items()))
        first = after.rlike(rf"^\x20(?:{INITIALS})?$") & F.coalesce(F.get("shown", i + 1).rlike(rf"^{NAME}$"), F.lit(False))
        digits = F.regexp_replace(shown, "[^0-9]", "")
        kind = (F.when(shown.contains("@"), "email").when(shown.rlike(rf"^{ADDRESS}$"), "address")
                .when(shown.rlike(rf"^(?:{PHONE})$"), "phone").when(shown.rlike("^[0-9]"), "card")
                .when(shown.rlike(rf"^{ACCOUNT}$"), "account")
                .when(first & gender.isNotNull(), gender).otherwise("surname"))
        return F.struct(shown.alias("shown"), kind.alias("kind"),
                        F.when(kind.isin("phone", "card"), digits).when(kind == "account", F.lower(F.replace(shown, F.lit(" "))))
                        .otherwise(F.lower(shown)).alias("value"))
    def of_kind(kind: str) -> Column:
        return F.array_distinct(F.transform(F.filter("found", lambda m: m["kind"] == kind), lambda m: m["value"]))

    # A name has one kind in a text, whatever title or name stands beside it: the first in this order.
    given = ("given_f", "given_m", "given_x")
    one_kind = F.transform("found", lambda m: F.struct(m["shown"].alias("shown"), F.when(
        m["kind"].isin(*given, "surname"), F.coalesce(*(F.when(F.array_contains(kind, m["value"]), F.lit(kind)) for kind in given), m["kind"]))
        .otherwise(m["kind"]).alias("kind"), m["value"].alias("value")))
    return (texts.withColumn("shown", F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
            .withColumn("gaps", F.split("text", PERSONAL, -1))
            .withColumn("found", F.transform("shown", described))
            .withColumns({kind: of_kind(kind) for kind in given}).withColumn("found", one_kind).drop("shown", *given))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``kind`` and ``value`` a surrogate that no other has and that isn't real."""
    now = stored(values.select("kind", "value", F.lit(0).alias("attempt")).distinct())
    while True:
        drawn = now.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        real = now.select(F.col("kind").alias("real_kind"), F.col("value").alias("real_value"))
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        judged = drawn.withColumn("rank", rank).join(
            real, (F.col("real_value") == F.col("surrogate")) & (F.col("real_kind") == F.col("kind")), "left")
        clash = F.col("real_kind").isNotNull() | (F.col("rank") > 1)
        judged = stored(judged.select("kind", "value", "attempt", "surrogate", clash.alias("clash")))
        if not judged.where("clash").limit(1).count():
            return judged.select("kind", "value", "surrogate")
        now = judged.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _shaped(surrogate: Column, shown: Column, kind: Column) -> Column:
    """A surrogate in the form of the mention: its separators, or its capitals."""
    def given(c: Column) -> Column:
        return c.rlike("[0-9]") | ((kind == "account") & c.rlike("[A-Z]"))

    filled = F.aggregate(F.split(shown, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda state, c: F.struct(
        F.concat(state["text"], F.when(given(c), F.substr(surrogate, state["next"], F.lit(1))).otherwise(c)).alias("text"),
        (state["next"] + given(c).cast("int")).alias("next")), lambda state: state["text"])
    return (F.when(kind.isin("phone", "card"), filled).when(kind == "account", F.upper(filled)).when((F.upper(shown) == shown) & (F.lower(shown) != shown), F.upper(surrogate))
            .when(kind.isin("email", "address"), surrogate).otherwise(F.initcap(surrogate)))


def _with_bare_names(gap: Column, chosen: Column) -> Column:
    """Parts of a gap in which names that the text holds elsewhere are replaced, each with ``n``, 0 or 1."""
    def part(before: Column, word: Column) -> Column:
        known = F.coalesce(*(F.try_element_at(chosen, F.concat(F.lit(f"{kind} "), F.lower(word))) for kind in ("surname", *ENDINGS["latin"])))
        return F.struct(F.concat(before, F.coalesce(_shaped(known, word, F.lit("name")), word, F.lit(""))).alias("text"),
                        known.isNotNull().cast("int").alias("n"))
    return F.zip_with(F.split(gap, BARE, -1), F.regexp_extract_all(gap, F.lit(BARE), F.lit(0)), part)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the personal data in every text.

    The same value and ``key`` give the same surrogate in all texts of a run. Keep
    the key secret: who has it can tell which surrogate a value gets.
    Returns one row per input row: the id, the new ``text`` and ``n_replaced``.
    Texts without personal data, null and empty ones stay as they are.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(_mentions(texts.where(F.col("text").rlike(PERSONAL))).select(F.xxhash64("id", "text").alias("row"), "id", "gaps", "found"))
    listed = found.select("row", F.explode(F.array_distinct(F.transform("found", lambda m: F.struct(m["kind"], m["value"])))).alias("m"))
    chosen = (listed.select("row", "m.*").distinct().join(distinct_surrogates(listed.select("m.*"), key), ["kind", "value"])
              .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "value"), "surrogate"))).alias("chosen")))
    shaped = F.transform("found", lambda m: _shaped(F.try_element_at("chosen", F.concat_ws(" ", m["kind"], m["value"])), m["shown"], m["kind"]))
    joined = F.array_join(F.transform("parts", lambda parts, i: F.concat(F.array_join(parts["text"], ""), F.coalesce(F.get("shaped", i), F.lit("")))), "")
    replaced = (found.join(chosen, "row").withColumn("shaped", shaped)
                .withColumn("parts", F.transform("gaps", lambda gap: _with_bare_names(gap, F.col("chosen"))))
                .select("id", joined.alias("text"), (F.size("found") + F.aggregate(
                    F.flatten("parts"), F.lit(0), lambda n, p: n + p["n"])).alias("n_replaced")))
    # Looking up the rows found is cheaper than matching the patterns against the whole corpus once more.
    others = (texts.withColumn("row", F.xxhash64("id", "text")).join(found.select("row").distinct(), "row", "left_anti")
              .select("id", "text", F.lit(0).alias("n_replaced")))
    return others.union(replaced).toDF(id_col, "text", "n_replaced")
