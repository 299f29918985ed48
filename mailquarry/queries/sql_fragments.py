"""DuckDB SQL fragments shared across queries."""

SPACE = r"[ \t\n\x0B\f\r]"
NON_SPACE = r"[^ \t\n\x0B\f\r]"
LINE_CHARACTER = r"[^\n\r\x{85}\x{2028}\x{2029}]"

USER_NAME = "mail_fields['UserName']"
FOLDER_NAME = "mail_fields['FolderName']"
SENT_AT = "epoch_ms(date_utc_epoch)"

LETTER_COUNT = r"length(regexp_replace(body, '\PL+', '', 'g'))"
NON_SPACE_COUNT = f"length(regexp_replace(body, '{SPACE}+', '', 'g'))"
LETTER_RATIO = f"({LETTER_COUNT} / nullif({NON_SPACE_COUNT}, 0))"

WORDS = r"regexp_extract_all(body, '\w+')"
# Unicode lowercases the dotted capital I to two code points; DuckDB keeps only the first.
TOKENS = """list_filter(
    regexp_extract_all(lower(replace(body, chr(304), 'i' || chr(775))), '[a-z]+'),
    lambda token: length(token) <= 76)"""

FORWARD_MARKER = "repeat('-', 22) || ' Forwarded by'"
BEFORE_FORWARD = f"string_split(replace(body, chr(10), ' '), {FORWARD_MARKER})[1]"

JSON_MAIL = f"""
json_mail AS MATERIALIZED (
    SELECT line_id, json_text, document IS NOT NULL AS ok,
           document ->> '$.headers.From' AS sender, document ->> '$.payload' AS body
    FROM (SELECT *, CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^{SPACE}*[{{]')
                         THEN json_text END AS document
          FROM mail_json WHERE regexp_matches(json_text, '{NON_SPACE}')))"""
