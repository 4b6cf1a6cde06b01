"""DuckDB SQL fragments shared by the reference queries for the built-in jobs."""

STANDARD_PROMPT_PREFIX = "'Generate a response for: '"
DETAILED_PROMPT_PREFIX = (
    "'You are a helpful assistant. Generate a detailed response for: '"
)

FORMAT_RANK = "list_position(['jsonl', 'csv', 'parquet', 'json'], output_format)"
TOKEN_COUNT = r"len(regexp_extract_all(prompt, '[^ \t\r\n]+'))::INTEGER"


def null_if_na_token(field: str) -> str:
    return f"""CASE WHEN {field} NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN {field} END"""


def strict_json(text: str) -> str:
    """Build SQL that parses ``text`` as strict JSON, yielding null if it is invalid.

    DuckDB's own parser would accept trailing commas, NaN and infinities.
    """
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, ',\s*[\]}}]|(?i:nan|inf)')"
    return (
        f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)::JSON"
    )


def typed_json(text: str, label: str, score: str) -> str:
    """Build SQL that converts three JSON values to typed ``text``, ``label`` and ``score`` columns."""
    return f"""({text}) ->> '$' AS text,
        CASE WHEN json_type({label}) IN ('BIGINT', 'UBIGINT') THEN try_cast(({label}) ->> '$' AS BIGINT) END AS label,
        CASE WHEN json_type({score}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (({score}) ->> '$')::DOUBLE END AS score"""


def unnest_json_members(value: str) -> str:
    """Build SQL that unnests a JSON array or object into ``key`` and ``member`` columns, one row per entry."""
    is_array = f"json_type({value}) = 'ARRAY'"
    return f"""unnest(if({is_array}, range(json_array_length({value})::BIGINT)::VARCHAR[], json_keys({value}))) AS key,
        unnest(if({is_array}, json_extract({value}, '$[*]'), json_extract({value}, '$.*'))) AS member"""


def first_instructions(prompt_prefix: str = STANDARD_PROMPT_PREFIX) -> str:
    """Build a subquery that selects the first hub record per instruction, along with its prompt."""
    return f"""(
        SELECT *, {prompt_prefix} || coalesce(instruction, 'None') AS prompt FROM hub_records
        QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY record_id) = 1
    )"""


PREFERRED_RECORDS = f"""(
    SELECT * FROM saved_outputs WHERE output_format IN ('jsonl', 'csv', 'parquet', 'json')
    QUALIFY {FORMAT_RANK} = min({FORMAT_RANK}) OVER (PARTITION BY experiment_name)
)"""

LINES = rf"""(
    SELECT *, CASE WHEN json_type(record) = 'OBJECT' THEN 'loaded'
                   WHEN regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'blank' ELSE 'malformed' END AS status
    FROM (SELECT *, {strict_json("raw_line")} AS record FROM (SELECT *, count(*) AS n FROM jsonl_lines GROUP BY ALL))
)"""

CALLS = f"""(
    SELECT *, CASE WHEN status_code NOT BETWEEN 400 AND 599 AND json_type(body, '$.choices[0].text') = 'VARCHAR'
                   THEN body ->> '$.choices[0].text' END AS completion
    FROM (SELECT *, {strict_json("reply_body")} AS body FROM (SELECT DISTINCT * FROM api_replies))
)"""

DOCUMENT_RECORDS = f"""(
    WITH documents AS (SELECT file_id, {strict_json("content")} AS document FROM json_files),
    members AS (
        SELECT file_id, outer_type, key AS label, member AS value, json_type(member) AS kind
        FROM (SELECT file_id, json_type(document) AS outer_type, {unnest_json_members("document")} FROM documents)
    ),
    layouts AS (
        SELECT file_id, CASE
            WHEN bool_and(outer_type = 'ARRAY' AND kind = 'OBJECT') THEN 'records'
            WHEN bool_and(outer_type = 'OBJECT' AND kind = 'ARRAY') AND count(DISTINCT json_array_length(value)) = 1
                THEN 'lists'
            WHEN bool_and(outer_type = 'OBJECT' AND kind = 'OBJECT'
                          AND regexp_full_match(array_to_string(json_keys(value) || ['0'], ','), '[0-9]+(,[0-9]+)*'))
                THEN 'indexed' END AS layout
        FROM members GROUP BY file_id
    ),
    cells AS (
        SELECT file_id, layout, if(layout = 'records', label, key)::BIGINT AS record_no,
               if(layout = 'records', key, label) AS name, member AS value
        FROM (
            SELECT file_id, layout, label, {unnest_json_members("value")}
            FROM members JOIN layouts USING (file_id) WHERE layout IS NOT NULL
        )
        UNION ALL
        SELECT file_id, layout, label::BIGINT, NULL, NULL
        FROM members JOIN layouts USING (file_id) WHERE layout = 'records'
    ),
    records AS (
        SELECT file_id, record_no, layout, any_value(value) FILTER (name = 'text') AS t,
               any_value(value) FILTER (name = 'label') AS l, any_value(value) FILTER (name = 'score') AS s
        FROM cells GROUP BY ALL
    )
    SELECT file_id, record_no, layout, {typed_json("t", "l", "s")} FROM records
)"""

_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'

CSV_FILES = rf"""(
    WITH bodies AS (SELECT * EXCLUDE (content), regexp_replace(content, '^\x{{FEFF}}', '') AS body FROM csv_files),
    split AS (
        SELECT *, [
            [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(',' || record, ',({_CSV_FIELD})', 1)]
            FOR record IN regexp_extract_all(body, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') IF record <> ''
        ] AS lines
        FROM bodies
    )
    SELECT * EXCLUDE (body, lines), lines[1] AS header, lines[2:] AS records, CASE
        WHEN regexp_full_match(body, '[\r\n]*') THEN 'no_header'
        WHEN NOT regexp_full_match(body, '{_CSV_FIELD}(?:[,\r\n]{_CSV_FIELD})*') THEN 'open_quote'
        WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'long_record'
        ELSE 'ok' END AS verdict
    FROM split
)"""

CSV_RECORDS = f"""(
    SELECT bundle_name, file_id, header, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS fields
    FROM {CSV_FILES} WHERE verdict = 'ok'
)"""


def csv_field(header_expr: str) -> str:
    """Build SQL that looks up a ``CSV_RECORDS`` field by the header name that ``header_expr`` evaluates to."""
    return null_if_na_token(f"fields[list_position(header, {header_expr})]")
