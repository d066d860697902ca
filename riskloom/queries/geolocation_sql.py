"""DuckDB reference SQL for the ``geolocation`` queries."""

from collections.abc import Callable

from riskloom.queries.cleaning_sql import CLEAN_PURCHASES, IPV4_PATTERN


def _parse_ipv4_sql(text: str) -> str:
    octets = (
        f"try_cast(split_part({text}, '.', {index}) AS BIGINT) * {256 ** (4 - index)}"
        for index in range(1, 5)
    )
    return f"CASE WHEN regexp_full_match({text}, '{IPV4_PATTERN}') THEN {' + '.join(octets)} END"


def _parse_ipv4_or_numeric_sql(text: str) -> str:
    integer_part = f"try_cast(split_part({text}, '.', 1) AS BIGINT)"
    numeric_ip = rf"CASE WHEN regexp_full_match({text}, '\d+(\.\d+)?') AND {integer_part} <= 4294967295 THEN {integer_part} END"
    return f"coalesce({_parse_ipv4_sql(text)}, {numeric_ip})"


def _ranges(parse_ip: Callable[[str], str]) -> str:
    return f"""
    SELECT {parse_ip("lower_bound_ip_address")} AS low, {parse_ip("upper_bound_ip_address")} AS high, country
    FROM ip_ranges WHERE low IS NOT NULL AND high IS NOT NULL"""


def _geolocate_sql(source_sql: str, ranges_sql: str) -> str:
    """Build an as-of join on ``address`` that adds the IP range bounds and country to ``source_sql``."""
    return f"""
    SELECT placed.*, low, high, CASE WHEN address IS NULL OR address > high THEN 'Unknown' ELSE country END AS country
    FROM ({source_sql}) placed ASOF LEFT JOIN (
        SELECT * FROM ({ranges_sql})
        QUALIFY row_number() OVER (PARTITION BY low ORDER BY high DESC, country DESC NULLS LAST) = 1
    ) ON address >= low"""


def _keys(addresses_sql: str) -> str:
    """Build SQL for the address family and 128-bit key of each distinct IP string in the ``text`` column."""
    return rf"""
    WITH bodies AS (
        SELECT DISTINCT text, CASE WHEN regexp_full_match(text, '{IPV4_PATTERN}') THEN '::' || text
            ELSE regexp_replace(text, '%[^%/\s]+$', '') END AS body
        FROM ({addresses_sql}) WHERE text IS NOT NULL),
    tails AS (SELECT *, {_parse_ipv4_sql("split_part(body, ':', -1)")} AS quad FROM bodies),
    halves AS (
        SELECT text, [CASE WHEN half = '' THEN [] ELSE string_split(half, ':') END FOR half IN string_split(
            CASE WHEN quad IS NULL THEN body
                 ELSE regexp_replace(body, '[^:]*$', printf('%x:%x', quad // 65536, quad % 65536)) END, '::')] AS halves
        FROM tails),
    expanded AS (
        SELECT text, CASE WHEN len(halves) = 1 THEN halves[1]
            WHEN len(halves) = 2 AND len(flatten(halves)) < 8
            THEN halves[1] || ['0' FOR gap IN range(8 - len(flatten(halves)))] || halves[2] END AS hextets
        FROM halves)
    SELECT text,
        CASE WHEN len(hextets) = 8 AND list_bool_and([regexp_full_match(h, '[0-9a-fA-F]{{1,4}}') FOR h IN hextets])
             THEN array_to_string([lpad(lower(h), 4, '0') FOR h IN hextets], '') END AS ip_key,
        CASE WHEN ip_key IS NULL THEN 'invalid' WHEN text LIKE '%:%' THEN 'ipv6' ELSE 'ipv4' END AS family
    FROM expanded"""


AUDITED_IP_RANGES = f"""
WITH sorted AS (
    SELECT row_number() OVER (ORDER BY low, high, country NULLS FIRST) AS sort_position, * FROM ({_ranges(_parse_ipv4_sql)}))
SELECT sort_position, low AS lower_bound_ip_int, high AS upper_bound_ip_int, country,
    sort_position = max(sort_position) OVER (PARTITION BY low) AS in_effect, low > high AS inverted,
    coalesce(max(high) OVER (ORDER BY sort_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= low, false)
        AS overlaps_earlier
FROM sorted"""

IP_ADDRESS_KEYS = f"""
SELECT ip_address, family, ip_key, count(*) AS row_count
FROM shop_purchases JOIN ({_keys("SELECT ip_address AS text FROM shop_purchases")}) ON text = ip_address GROUP BY ALL"""

ENRICHED_PURCHASES = f"""
SELECT * EXCLUDE (address, low, high, country),
    coalesce(address, -1) AS ip_int, low AS lower_bound_ip_int, high AS upper_bound_ip_int, country
FROM ({_geolocate_sql(f"SELECT *, {_parse_ipv4_sql('ip_address')} AS address FROM ({CLEAN_PURCHASES})", _ranges(_parse_ipv4_sql))})"""

_ALL_ADDRESSES = """
SELECT ip_address AS text FROM shop_purchases
UNION SELECT unnest([lower_bound_ip_address, upper_bound_ip_address]) FROM ip_ranges"""
_KEYED_PURCHASES = "SELECT row_id, ip_key AS address FROM shop_purchases LEFT JOIN keyed ON text = ip_address"
_KEYED_RANGES = """
SELECT a.ip_key AS low, b.ip_key AS high, country
FROM ip_ranges JOIN keyed a ON a.text = lower_bound_ip_address JOIN keyed b ON b.text = upper_bound_ip_address"""

DUAL_STACK_COUNTRIES = f"""
WITH keyed AS MATERIALIZED (SELECT * FROM ({_keys(_ALL_ADDRESSES)}) WHERE ip_key IS NOT NULL)
SELECT row_id, address AS ip_key, low AS lower_key, high AS upper_key, country
FROM ({_geolocate_sql(_KEYED_PURCHASES, _KEYED_RANGES)})"""


def _raw_country_lookup_sql(parse_ip: Callable[[str], str]) -> str:
    return _geolocate_sql(
        f"SELECT row_id, {parse_ip('ip_address')} AS address FROM shop_purchases",
        _ranges(parse_ip),
    )


NUMERIC_ADDRESS_COUNTRIES = f"""
SELECT row_id, coalesce(wide.address, -1) AS ip_int, wide.country, narrow.country AS strict_country,
    wide.country IS DISTINCT FROM narrow.country AS changed
FROM ({_raw_country_lookup_sql(_parse_ipv4_or_numeric_sql)}) wide JOIN ({_raw_country_lookup_sql(_parse_ipv4_sql)}) narrow USING (row_id)"""

GEOLOCATION_COVERAGE = f"""
WITH ranges AS MATERIALIZED ({_ranges(_parse_ipv4_sql)}),
outcomes AS (
    SELECT ip_int, class, CASE WHEN ip_int = -1 THEN 'unreadable'
        WHEN lower_bound_ip_int IS NULL THEN 'below_all'
        WHEN ip_int <= upper_bound_ip_int AND country IS NOT NULL THEN 'matched'
        WHEN ip_int <= upper_bound_ip_int THEN 'no_country'
        WHEN EXISTS (SELECT 1 FROM ranges WHERE ip_int BETWEEN low AND high) THEN 'shadowed'
        ELSE 'uncovered' END AS outcome
    FROM ({ENRICHED_PURCHASES}))
SELECT outcome, count(*) AS purchases, count(DISTINCT nullif(ip_int, -1)) AS addresses,
    count(*) FILTER (class = 1) AS frauds, count(*) / sum(count(*)) OVER () AS share
FROM outcomes GROUP BY outcome"""

_TEXT_COLUMNS = ("device_id", "source", "browser", "sex", "ip_address", "country")

EXPORTED_PURCHASES = f"""
SELECT row_number() OVER (ORDER BY ip_int, row_id) AS sort_position,
    * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({ENRICHED_PURCHASES})"""
