WITH addresses AS (
    SELECT
        list_reduce([try_cast(octet AS BIGINT) FOR octet IN string_split(ip, '.')], lambda high, low: high * 256 + low)
            AS number,
        count(*) FILTER (is_bad) AS n_bad,
        count(*) FILTER (is_good) AS n_good,
        n_bad >= 10 AND n_bad > n_good AS is_offender,
        n_good > 0 AND n_good >= n_bad AS is_bystander
    FROM (
        SELECT source_ip AS ip, status = 'failed' AS is_bad, status = 'success' AS is_good FROM auth_logs
        UNION ALL SELECT source_ip, action = 'blocked', action = 'allowed' FROM firewall_events
        UNION ALL SELECT client_ip, status >= 400, status IN (200, 201) FROM api_gateway_logs
    )
    WHERE regexp_full_match(ip, '$ipv4') AND NOT starts_with(ip, '10.')
    GROUP BY ip
), bannable AS (
    SELECT
        (number >> (32 - prefix_length)) << (32 - prefix_length) AS base,
        prefix_length,
        list(number) FILTER (is_offender) AS members,
        sum(n_bad)::BIGINT AS bad_events,
        sum(n_good)::BIGINT AS good_events
    FROM addresses, range(24, 33) AS lengths(prefix_length)
    GROUP BY base, prefix_length
    HAVING bool_or(is_offender) AND NOT bool_or(is_bystander)
)
-- Each offender goes with as many others as it can, in the narrowest network that holds them.
SELECT DISTINCT
    concat_ws('.', base >> 24, (base >> 16) % 256, (base >> 8) % 256, base % 256) || '/' || prefix_length AS network,
    prefix_length::INTEGER AS prefix_length,
    len(members) AS offenders,
    bad_events,
    good_events
FROM (SELECT *, unnest(members) AS offender FROM bannable)
QUALIFY row_number() OVER (PARTITION BY offender ORDER BY len(members) DESC, prefix_length DESC) = 1
