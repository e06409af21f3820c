"""Column expressions over JSON text held in string columns.

Configuration documents are parsed into Spark's VARIANT type. `to_json` of a
variant sorts object keys at every depth; with numbers respelled by value
(`1e2`, `100.0` and `100` alike) this gives a canonical spelling: two
documents are equal as JSON values when their canonical spellings are
equal. Everything runs inside the JVM with built-in and higher-order
functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.parsing import _col

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_TEXT = (
    r'^(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|true|false|null|"(?:[^"\\]++|\\.)*+")$'
)


def _single_container(text: Column) -> Column:
    """True when the text holds exactly one object or array and nothing after it.

    String literals are blanked first, so only structural brackets remain;
    the outermost bracket must close on the last character.
    """
    no_strings = F.regexp_replace(text, _STRING_LITERAL, '""')
    brackets = F.regexp_replace(no_strings, r"[^\[\]{}]", "")
    state = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(False).alias("closed"), F.lit(False).alias("bad")),
        lambda acc, ch: F.struct(
            (
                acc["depth"]
                + F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
            ).alias("depth"),
            (
                acc["closed"]
                | (
                    acc["depth"]
                    + F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
                    == 0
                )
            ).alias("closed"),
            (acc["bad"] | acc["closed"]).alias("bad"),
        ),
    )
    ends_closed = no_strings.rlike(r"[\]}]$")
    return ends_closed & ~state["bad"]


def parse_json_strict(text: Column | str) -> Column:
    """Parses JSON text to a VARIANT; NULL unless it is exactly one valid JSON value.

    Text that does not parse, repeats a key inside an object, or carries
    anything after the first value is rejected. Outer white space is allowed.
    """
    text = _col(text)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    container = trimmed.startswith("{") | trimmed.startswith("[")
    whole = F.when(container, _single_container(trimmed)).otherwise(trimmed.rlike(_SCALAR_TEXT))
    return F.when(whole, F.try_parse_json(text))


# Tokens of compact JSON text: string literals, numbers, runs of other
# characters, and a lone minus sign.
_JSON_TOKENS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.]*(?:E-?[0-9]+)?|[^"0-9-]+|-'
# Numbers that need respelling: those with an exponent or a trailing `.0`.
_DOUBLE_TOKEN = r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+$|^-?[0-9]+\.0$"


def _let(value: Column, use) -> Column:
    """use(value) with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _plain_number(token: Column) -> Column:
    """A number token with an exponent or a trailing `.0`, respelled as a plain decimal.

    A number then reads the same whether its document spelled it `1e2` or
    `100`. Values that no decimal of 38 digits holds keep their spelling.
    """
    whole, small = token.try_cast("decimal(38,0)"), token.try_cast("decimal(38,37)")
    mixed = token.try_cast("decimal(38,16)")
    fraction = F.when(token.contains("E-"), F.coalesce(small, mixed)).otherwise(mixed)
    text = F.regexp_replace(F.regexp_replace(fraction.cast("string"), r"0+$", ""), r"\.$", "")
    return F.coalesce(text, whole.cast("string"), token)


def _numbers_by_value(compact: Column) -> Column:
    """Compact JSON with every number spelled by its value (see `_plain_number`)."""

    def rewritten(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKENS), 0)
        spelled = F.transform(
            tokens, lambda t: F.when(t.rlike(_DOUBLE_TOKEN), _plain_number(t)).otherwise(t)
        )
        needs_work = text.rlike(r"[0-9]\.0[,\]}]|[0-9]\.0$|[0-9]E")
        return F.when(needs_work, F.array_join(spelled, "")).otherwise(text)

    return _let(compact, rewritten)


def _canonical_variant(value: Column) -> Column:
    """Canonical text of a VARIANT: sorted keys, compact, numbers by value."""
    return _numbers_by_value(F.to_json(value))


def json_is_malformed(text: Column | str) -> Column:
    """True when the text is not NULL and is not one valid JSON value."""
    text = _col(text)
    return text.isNotNull() & parse_json_strict(text).isNull()


def canonical_json(text: Column | str) -> Column:
    """Compact JSON with object keys sorted at every depth and numbers spelled
    by value; NULL for invalid text."""
    return _canonical_variant(parse_json_strict(text))


def json_equal(a: Column | str, b: Column | str) -> Column:
    """JSON value equality: key order and white space ignored, array order kept.

    NULL when either side is not valid JSON.
    """
    return canonical_json(a) == canonical_json(b)


def _key_text(key: Column) -> Column:
    return F.to_json(F.array(key))


def _canonical_policy_value(value: Column) -> Column:
    """A statement value: strings and lists of strings as a sorted multiset."""
    kind = F.schema_of_variant(value)
    strings = F.try_variant_get(value, "$", "array<string>")
    as_list = F.when(kind == F.lit("STRING"), F.array(F.try_variant_get(value, "$", "string"))).when(
        (kind == F.lit("ARRAY<STRING>")) & F.forall(strings, lambda v: v.isNotNull()), strings
    )
    return F.when(as_list.isNotNull(), F.concat(F.lit("S"), F.to_json(F.array_sort(as_list)))).otherwise(
        F.concat(F.lit("J"), _canonical_variant(value))
    )


def _canonical_statement(statement: Column) -> Column:
    members = F.try_variant_get(statement, "$", "map<string,variant>")
    entries = F.transform(
        F.map_entries(members),
        lambda e: F.concat(_key_text(e["key"]), F.lit(":"), _canonical_policy_value(e["value"])),
    )
    return F.when(members.isNull(), F.concat(F.lit("J"), _canonical_variant(statement))).otherwise(
        F.concat(F.lit("{"), F.array_join(F.array_sort(entries), ","), F.lit("}"))
    )


def canonical_policy(text: Column | str) -> Column:
    """Canonical spelling of an access policy for equality tests.

    Members other than `Statement` compare as JSON values. `Statement` is a
    multiset of statements (a single object counts as a list of one); inside
    a statement a lone string equals a one-element list and lists of strings
    compare as multisets. A list of named policies (objects with a
    `PolicyName` and a `PolicyDocument`) is a multiset of them. NULL for
    invalid JSON.
    """
    return _let(parse_json_strict(text), lambda p: F.coalesce(_canonical_named_policies(p), _canonical_policy(p)))


def _canonical_named_policies(parsed: Column) -> Column:
    """Canonical spelling of a list of named policies; NULL for anything else."""
    policies = F.try_variant_get(parsed, "$", "array<map<string,variant>>")

    def is_named(policy: Column) -> Column:
        return F.coalesce(F.map_contains_key(policy, "PolicyName") & F.map_contains_key(policy, "PolicyDocument"), F.lit(False))

    def member(entry: Column) -> Column:
        document = entry["key"] == "PolicyDocument"
        value = F.when(document, _canonical_policy(entry["value"])).otherwise(_canonical_variant(entry["value"]))
        return F.concat(_key_text(entry["key"]), F.lit(":"), value)

    spelled = F.transform(policies, lambda p: F.array_join(F.array_sort(F.transform(F.map_entries(p), member)), ","))
    return F.when((F.size(policies) > 0) & F.forall(policies, is_named), F.concat(F.lit("N"), F.to_json(F.array_sort(spelled))))


def policies_by_name(text: Column | str) -> Column:
    """A policy's statements grouped by `Sid`: a map from each to the canonical spelling of its policy.

    Equal spellings mean policies that grant the same. Statements without a
    string `Sid` are left out. The map is empty for a NULL policy and one
    without statements, and NULL for invalid JSON.
    """
    text = _col(text)

    def sid(statement: Column) -> Column:
        value = F.try_variant_get(statement, "$.Sid", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    def grouped(parsed: Column) -> Column:
        top = F.try_variant_get(parsed, "$", "map<string,variant>")
        version = _canonical_variant(F.element_at(top, F.lit("Version")))
        spelled = F.transform(_statements(top), lambda s: F.struct(sid(s).alias("sid"), _canonical_statement(s).alias("s")))
        named = F.filter(spelled, lambda n: n["sid"].isNotNull())

        def of_name(all_named: Column) -> Column:
            def policy(name: Column) -> Column:
                own = F.transform(F.filter(all_named, lambda n: n["sid"] == name), lambda n: n["s"])
                return F.struct(name, F.to_json(F.struct(version.alias("version"), F.array_sort(own).alias("statements"))))

            return F.map_from_entries(F.transform(F.array_distinct(F.transform(all_named, lambda n: n["sid"])), policy))

        return F.when(parsed.isNotNull(), F.coalesce(_let(named, of_name), nothing))

    nothing = F.create_map().cast("map<string,string>")
    return F.when(text.isNull(), nothing).otherwise(_let(parse_json_strict(text), grouped))


def _statements(top: Column) -> Column:
    """The statements of a policy's members; a single one counts as a list of one, NULL if there are none."""
    statement = F.element_at(top, F.lit("Statement"))
    listed = F.try_variant_get(statement, "$", "array<variant>")
    return F.when(statement.isNotNull(), F.coalesce(listed, F.array(statement)))


def _canonical_policy(parsed: Column) -> Column:
    top = F.try_variant_get(parsed, "$", "map<string,variant>")
    others = F.array_sort(
        F.transform(
            F.map_entries(F.map_filter(top, lambda k, v: k != F.lit("Statement"))),
            lambda e: F.concat(_key_text(e["key"]), F.lit(":"), _canonical_variant(e["value"])),
        )
    )
    statement = F.element_at(top, F.lit("Statement"))
    canon_statements = F.array_sort(F.transform(_statements(top), _canonical_statement))
    object_form = F.to_json(
        F.struct(
            others.alias("members"),
            statement.isNotNull().alias("has_statement"),
            canon_statements.alias("statements"),
        )
    )
    return F.when(parsed.isNull(), F.lit(None).cast("string")).when(
        top.isNull(), F.concat(F.lit("J"), _canonical_variant(parsed))
    ).otherwise(object_form)


def policy_equal(a: Column | str, b: Column | str) -> Column:
    """True when two access policies grant the same; NULL when either is invalid JSON."""
    return canonical_policy(a) == canonical_policy(b)


def json_string_at(text: Column | str, path: str) -> Column:
    """The string at a JSON path; NULL for invalid JSON, a missing path or a non-string."""
    value = F.try_variant_get(parse_json_strict(text), path, "variant")
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string")
    )


def json_number_at(text: Column | str, path: str, scale: int = 6) -> Column:
    """The number at a JSON path as a decimal; NULL when absent, not a number or finer than `scale` digits."""
    value = F.try_variant_get(parse_json_strict(text), path, "variant")
    kind = F.schema_of_variant(value)
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith(
        "DECIMAL"
    )
    number = F.try_variant_get(value, "$", f"decimal(38,{scale})")
    return F.when(numeric & (number.cast("double") == F.try_variant_get(value, "$", "double")), number)


def json_value_at(text: Column | str, path: str) -> Column:
    """Compact JSON text of the value at a path; NULL when absent or invalid."""
    return F.to_json(F.try_variant_get(parse_json_strict(text), path, "variant"))


def json_pointer_token(key: Column) -> Column:
    """Escapes an object key as a JSON Pointer reference token (`~` then `/`)."""
    return F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def patch_document(properties: Column | str, policy: Column | str, tags: Column | str) -> Column:
    """JSON patch list that sets every declared property, then the policy and tags.

    One `replace` operation per top-level property in ascending key order,
    then `/Policy` when a policy is given, then `/Tags`. NULL when any given
    text is not valid JSON or the properties are not an object.
    """
    props = parse_json_strict(properties)
    pol_text = _col(policy)
    pol = parse_json_strict(pol_text)
    tag = parse_json_strict(tags)
    members = F.try_variant_get(props, "$", "map<string,variant>")

    def op(path: Column, value: Column) -> Column:
        return F.struct(F.lit("replace").alias("op"), path.alias("path"), value.alias("value"))

    property_ops = F.transform(
        F.array_sort(F.map_keys(members)),
        lambda k: op(F.concat(F.lit("/"), json_pointer_token(k)), F.element_at(members, k)),
    )
    policy_op = op(F.lit("/Policy"), pol)
    tags_op = op(F.lit("/Tags"), tag)
    with_policy = F.concat(property_ops, F.array(policy_op, tags_op))
    without_policy = F.concat(property_ops, F.array(tags_op))
    ops = F.when(pol_text.isNull(), without_policy).otherwise(with_policy)
    valid = members.isNotNull() & tag.isNotNull() & (pol_text.isNull() | pol.isNotNull())
    return F.when(valid, F.to_json(ops))
