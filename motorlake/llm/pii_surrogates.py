"""Surrogates for personal data: keyed replacements of the same type, script and format.

Mentions are found by pattern and reduced to entities: an address in any case, a
number in any spacing, a name with or without its given name.  Each entity gets
one replacement, derived from a secret key, so it stays the same person
throughout the corpus.  Replacements that two entities would share, or that are
somebody's real data, are drawn again until all differ.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved

TITLES = {"m": ["Mr", "Herr", "Monsieur", "M", "Señor", "Sr", "Г-н", "Господин"],
          "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Г-жа", "Госпожа"],
          "x": ["Dr", "Prof", "Professor", "Doctor", "Docteur", "Doktor", "Rev", "Mx", "Доктор"]}
PARTICLES = ["von", "van", "vom", "zu", "zur", "de", "der", "den", "del", "della", "di", "da", "dos", "du", "la", "le", "ter", "ten", "y", "bin", "фон"]
_TITLE = "|".join(t for ts in TITLES.values() for t in ts)
_INITIALS = "".join(sorted({t[0] for ts in TITLES.values() for t in ts}))

# Possessive quantifiers and leading conditions keep the search linear on long runs without spaces.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
# With a country code or a bracket; then, unless part of a decimal number, national forms: pairs after a leading 0,
# 9 to 11 digits in one run or after an area code, 2-4-4 and 3-3-4 groups.  Dates fit none of them.
PHONE = (r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d[ .-](?=\d{2,4}(?:[ .-]?\d{2,4}){2}))?|\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
         r"|(?<!\d[.,])(?:0[1-9](?<gap>[ ./-]?)\d\d(?:\k<gap>\d\d){3}|0[1-9]\d{7,9}|(?=0[1-9]\d{1,3}[ /-])0[1-9]\d(?:[ /-]?\d){6,8}"
         r"|0[1-9][ -]\d{4}[ -]?\d{4}|[2-9]\d\d(?<dash>[ .-])[1-9]\d\d\k<dash>\d{4}))(?!\w)")
CARD = r"(?<![\w.])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
SECRET = (r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<!\w)[0-9a-f]{32,64}(?!\w)"
          r"|(?<=[=:]\s?[\"']?)(?<=(?i:password|passwd|secret|token|api_key)\s?[=:]\s?[\"']?)[\w+/-]{8,}")
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
IPV6 = (r"(?<![\w:])(?=[a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}"
        r"|(?:[0-9a-fA-F]{1,4}:){1,7}:)(?![\w:])")
US_ID = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
SPANISH_ID = r"(?<!\w)\d{8}-?[A-HJ-NP-TV-Z](?!\w)"
NAME = r"\p{Lu}(?:\p{L}|-(?=\p{L})|['’](?=\p{Lu}))+"
_PARTICLE = f"(?:(?:{'|'.join(PARTICLES)}) )"
PERSON = (rf"(?=[{_INITIALS}])(?<!\w)(?:(?:{_TITLE})\.? )+(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLE}{{0,3}}{NAME}(?: (?:{_PARTICLE}{{0,3}}{NAME}|\p{{Lu}}\.(?= \p{{Lu}}))){{0,4}}")
# Cheap conditions that all alternatives share come first, as the search asks at every character.
NUMBER = rf"(?=[\d+(]){IP}|(?=[\d+(])(?:{US_ID}|{SPANISH_ID}|{PHONE}|{CARD})"
MENTION = rf"(?U)(?<!\w)(?=\S)(?:{EMAIL}|{SECRET}|(?=[\da-fA-F]){IPV6}|(?=[A-Z]{{2}}\d){IBAN}|{NUMBER}|{PERSON})"
# In a text with a titled name, its words may stand alone as well.
MENTION_OR_NAME = f"{MENTION}|(?<!\\w){NAME}"

# Letters are replaced within their own alphabet and case.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "àâäáãçèéêëíîïñóôöõùúûü", "ÀÂÄÁÃÇÈÉÊËÍÎÏÑÓÔÖÕÙÚÛÜ"]
SYLLABLES = {"latin": "ba be bo da de do fa fe ga ka ke ko la le lo ma me mo na ne no ra re ro sa se ta te to va ve vi".split(),
             "cyrillic": "ба бе бо да де до фа га ка ке ко ла ле ло ма ме мо на не но ра ре ро са се та те то ва ве ви".split()}
ENDINGS = {"latin": {"given_m": "n", "given_f": "na", "given_x": "ri", "surname": "rd"},
           "cyrillic": {"given_m": "н", "given_f": "на", "given_x": "ри", "surname": "ко"}}
PART = "array<struct<kind:string,value:string>>"


def _part(kind: str | None, value: Column) -> Column:
    return F.struct(F.lit(kind).cast("string").alias("kind"), value.alias("value"))


def split_mention(mention: Column) -> Column:
    """The parts of a mention: entities with their kind, and literal text (kind null) between them."""
    is_ = lambda pattern: mention.rlike(rf"(?U)\A(?:{pattern})\z")
    title = F.regexp_extract(mention, rf"(?U)\A((?:(?:{_TITLE})\.? )+)", 1)
    titled = lambda gender: mention.rlike(rf"(?U)\A(?:(?:{_TITLE})\.? )*(?:{'|'.join(TITLES[gender])})\.? ")
    given = F.when(titled("f"), "given_f").when(titled("m"), "given_m").otherwise("given_x")
    words = F.split(F.substring(mention, F.length(title) + 1, F.length(mention)), " ")
    names = F.flatten(F.transform(words, lambda w, i: F.array(
        _part(None, F.when(i == 0, title).otherwise(" ")),
        F.struct(F.when(w.isin(PARTICLES), None).when(i == F.size(words) - 1, "surname").otherwise(given).alias("kind"), w.alias("value")))))
    return F.when(mention.contains("@"), F.array(
        _part("user", F.substring_index(mention, "@", 1)), _part(None, F.lit("@")),
        _part("domain", F.regexp_extract(mention, r"(?s)@(.*)\.[^.]*\z", 1)),
        _part(None, F.regexp_extract(mention, r"(?s)(\.[^.]*)\z", 1)))) \
        .when(is_(IP), F.array(_part("ip", mention))) \
        .when(is_(IPV6), F.array(_part("ipv6", mention))) \
        .when(is_(IBAN), F.array(_part("iban", mention))) \
        .when(is_(US_ID), F.array(_part("us_id", mention))) \
        .when(is_(SPANISH_ID), F.array(_part("spanish_id", mention))) \
        .when(is_(PHONE), F.array(_part("phone", mention))) \
        .when(is_(CARD), F.array(_part("card", mention))) \
        .when(title == "", F.when(mention.startswith("AKIA"), F.array(
            _part(None, F.lit("AKIA")), _part("secret", F.substring(mention, 5, 1_000_000))))
            .otherwise(F.array(_part("secret", mention)))) \
        .otherwise(names).cast(PART)


def canonical(kind: Column, value: Column) -> Column:
    """What all spellings of one entity have in common."""
    return F.when(kind.isin("phone", "card", "us_id"), F.regexp_replace(value, r"(?U)\D", "")) \
        .when(kind.isin("iban", "spanish_id"), F.regexp_replace(value, "[ -]", "")) \
        .when(kind.isin("ip", "secret"), value).otherwise(F.lower(value))


def _draw(seed: Column, i: Column, n: Column | int) -> Column:
    """A number below ``n`` that depends on the seed and position ``i`` alone."""
    return (F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i.cast("string")), 256), 1, 12), 16, 10).cast("long")
            % (F.lit(n) if isinstance(n, int) else n)).cast("int")


def _scramble(text: Column, seed: Column, keep: Column, hexadecimal: Column) -> Column:
    """Replace each character from position ``keep`` on by another of its alphabet."""
    def change(c: Column, i: Column) -> Column:
        alphabet = reduce(lambda rest, a: F.when(F.instr(F.lit(a), c) > 0, F.lit(a)).otherwise(rest), ALPHABETS, F.lit(""))
        size = F.when(hexadecimal & (alphabet == ALPHABETS[1]), F.lit(6)).otherwise(F.length(alphabet))
        return F.when((i < keep) | (alphabet == ""), c).otherwise(
            F.substring(alphabet, _draw(seed, i, F.greatest(size, F.lit(1))) + 1, F.lit(1)))
    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), change), "")


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit set as payment cards have it (Luhn)."""
    digits = F.reverse(F.filter(F.split(number, ""), lambda c: c != ""))
    total = F.aggregate(F.transform(digits, lambda c, i: F.when(i == 0, 0).when(i % 2 == 0, c.cast("int")).otherwise(
        (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int"))), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _remainder(number: Column, divisor: int) -> Column:
    """What a number of any length leaves when divided; a letter counts as 10 to 35."""
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.filter(F.split(number, ""), lambda c: c != ""), F.lit(0),
                       lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % divisor)


def _iban(plain: Column) -> Column:
    """The account number with its two check digits set."""
    country, account = F.substring(plain, 1, 2), F.substring(plain, 5, 100)
    return F.concat(country, F.lpad((98 - _remainder(F.concat(account, country, F.lit("00")), 97)).cast("string"), 2, "0"), account)


def _spanish_id(plain: Column) -> Column:
    """The number with its check letter set."""
    digits = F.substring(plain, 1, 8)
    return F.concat(digits, F.substring(F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), _remainder(digits, 23) + 1, F.lit(1)))


def surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """A replacement for a canonical entity; each attempt gives another one."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lit(str(attempt)), entity), 256)
    longer = attempt // 3  # short words run out of replacements of their own length
    hexadecimal = entity.rlike(r"\A[0-9a-f:]+\z") & kind.isin("secret", "ipv6")
    national = (entity.startswith("0") & (F.length(entity) >= 9)).cast("int")  # the leading 0 is no part of the number
    keep = F.when(kind == "phone", F.greatest(F.length(entity) - 10, national)).when(kind == "card", 1).when(kind == "iban", 4) \
        .when(kind == "us_id", 1).otherwise(0)
    plain = _scramble(F.when(kind.isin("user", "domain", "secret"), F.concat(entity, F.lit("a" * longer))).otherwise(entity),
                      seed, keep, hexadecimal)
    address = F.concat_ws(".", *[(_draw(seed, F.lit(i), 254) + 1).cast("string") for i in range(4)])

    def name(script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        some = [F.element_at(parts, _draw(seed, F.lit(i), len(SYLLABLES[script])) + 1) for i in range(3 + longer)]
        ending = reduce(lambda rest, k: F.when(kind == k, ENDINGS[script][k]).otherwise(rest), ENDINGS[script], F.lit(""))
        return F.concat(*some, ending)

    names = kind.isin("given_m", "given_f", "given_x", "surname")
    return F.when(kind == "ip", address).when(kind == "card", _with_check_digit(plain)) \
        .when(kind == "iban", _iban(plain)).when(kind == "spanish_id", _spanish_id(plain)) \
        .when(names & entity.rlike(r"\A[\p{IsLatin}'’-]+\z"), name("latin")) \
        .when(names & entity.rlike(r"\A[\p{IsCyrillic}-]+\z"), name("cyrillic")).otherwise(plain)


def assign_surrogates(entities: DataFrame, key: str, max_attempts: int = 200) -> DataFrame:
    """``kind``, ``entity``, ``surrogate`` for distinct (``kind``, ``entity``) rows.

    Within a kind no two entities share a surrogate and none is an entity of the
    input.  Of entities that draw the same one the smallest keeps it and the
    others draw again.  Raises RuntimeError if some find none, as when numbers of
    one length are nearly all in use.
    """
    entities = saved(entities.select("kind", "entity"), "entities")
    taken, done, left = entities, [], entities
    for attempt in range(max_attempts):
        drawn = left.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, attempt))
        won = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")) \
            .join(taken.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        won = saved(won.select("kind", "entity", "surrogate"), "surrogates")
        done.append(won)
        taken = taken.union(won.select("kind", "surrogate"))
        left = saved(left.join(won, ["kind", "entity"], "left_anti"), "unsettled")
        if left.isEmpty():
            return reduce(DataFrame.union, done)
    raise RuntimeError(f"no free surrogates after {max_attempts} attempts")


def _fill(kind: Column, value: Column, new: Column) -> Column:
    """The surrogate in the form in which the entity is written: spacing of numbers, case of words."""
    signs = F.filter(F.split(value, ""), lambda c: c != "")
    sign = lambda i: F.substring(new, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"(?U)[^\p{L}\d]", "")), F.lit(1))
    spaced = F.array_join(F.transform(signs, lambda c, i: F.when(c.rlike(r"(?U)[\p{L}\d]"), sign(i)).otherwise(c)), "")
    first = F.substring(value, 1, 1)
    return F.when(kind.isin("phone", "card", "iban", "us_id", "spanish_id"), spaced).when(kind.isin("ip", "secret"), new) \
        .when((value == F.upper(value)) & (value != F.lower(value)) & (F.length(value) > 1), F.upper(new)) \
        .when(first != F.lower(first), F.concat(F.upper(F.substring(new, 1, 1)), F.substring(new, 2, 1_000_000))) \
        .otherwise(new)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with surrogates in ``text_col``, and ``n_replaced`` in place of a column so named.

    E-mail and IP addresses, phone, card, account and national identity numbers,
    secrets and names after a title are replaced, as is every word of such a name
    elsewhere in its text; all other text stays as it is.  The same entity
    has the same surrogate in every row, whatever its spelling; another key gives
    other surrogates.  A null text stays null with 0 replacements.
    """
    text = docs[text_col]
    mentions = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    # An outer explode searches each text once; a plain one adds filters that search it again.
    found = saved(docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash"),
                              F.explode_outer(F.array_distinct(mentions)).alias("mention"))
                  .where(F.col("mention").isNotNull()), "mentions")
    parts = saved(found.select("mention").distinct()
                  .select("mention", F.posexplode(split_mention(F.col("mention"))).alias("at", "part"))
                  .select("mention", "at", "part.kind", "part.value", canonical(F.col("part.kind"), F.col("part.value")).alias("entity")),
                  "mention_parts")
    # A title such as Dr leaves the gender open; other mentions of the given name may tell it.
    gender = parts.where(F.col("kind").isin("given_m", "given_f")).groupBy("entity").agg(F.min("kind").alias("told"))
    parts = saved(parts.join(gender, "entity", "left").withColumn(
        "kind", F.when(F.col("kind") == "given_x", F.coalesce("told", "kind")).otherwise(F.col("kind"))).drop("told"), "told_parts")
    surrogates = assign_surrogates(parts.where("kind IS NOT NULL").select("kind", "entity").distinct(), key)
    new = parts.join(surrogates, ["kind", "entity"], "left").withColumn(
        "new", F.when(F.col("kind").isNull(), F.col("value")).otherwise(_fill(F.col("kind"), F.col("value"), F.col("surrogate"))))
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "new"))), lambda p: p["new"]), "")
    word = F.when((F.col("kind") == "surname") | F.col("kind").startswith("given"), F.struct(F.col("value").alias("old"), "new"))
    replacements = saved(new.groupBy("mention").agg(F.array_union(F.array(F.struct(F.col("mention").alias("old"), whole.alias("new"))),
                                                                  F.collect_set(word)).alias("pairs")), "replacements")
    of_text = found.distinct().join(replacements, "mention").select("id", "text_hash", F.explode("pairs").alias("pair")) \
        .groupBy("id", "text_hash", "pair.old").agg(F.min("pair.new").alias("new")) \
        .groupBy("id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("new"))

    same = of_text["id"].eqNullSafe(docs[id_col]) & (of_text["text_hash"] == F.xxhash64(text))
    between, mentions = F.split(text, MENTION_OR_NAME, -1), F.regexp_extract_all(text, F.lit(MENTION_OR_NAME), F.lit(0))
    changed = F.array_join(F.zip_with(between, mentions, lambda a, m: F.concat(a, F.coalesce(of_text["new"][m], m, F.lit("")))), "")
    columns = [F.when(of_text["new"].isNull(), text).otherwise(changed).alias(c) if c == text_col else docs[c]
               for c in docs.columns if c != "n_replaced"]
    replaced = F.size(F.filter(mentions, lambda m: of_text["new"][m].isNotNull()))
    count = F.when(of_text["new"].isNull(), 0).otherwise(replaced).cast("long")
    return docs.join(of_text, same, "left").select(*columns, count.alias("n_replaced"))
