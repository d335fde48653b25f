"""Expressions and common table expressions shared by the queries' DuckDB definitions."""


def normalized(name: str) -> str:
    """Return SQL that normalizes a category or item name for use in a column name."""
    return f"lower(replace(replace({name}, '-', '_'), ' ', '_'))"


def utc_timestamp(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC timestamp."""
    return f"make_timestamp({epoch_ms} * 1000)"


def hour_start(epoch_ms: str) -> str:
    """Return SQL that truncates epoch milliseconds to the hour, as epoch seconds."""
    return f"epoch(date_trunc('hour', {utc_timestamp(epoch_ms)}))::bigint"


DECODED_HOST = r"""coalesce(case when not regexp_matches(
        regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
    then regexp_extract(
        coalesce(try(url_decode(replace(url, '+', ' '))), url_decode(regexp_replace(
            replace(url, '+', ' '), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'))),
        '^\s*(?i:(?:url:)?(?:http|https|ftp|file))://(?:[^/?#@]*@)?'
        || '(\[[^\]/?#@]*\]|[^/?#:@]*)(?::[0-9]*)?(?:[/?#]|$)', 1) end, '')"""

DECODED_DOMAIN = f"regexp_replace({DECODED_HOST}, '^www[.]', '')"

STRICT_DOMAIN = r"""case when not regexp_matches(
        regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '[\x00-\x20"|\\<>^`{}%]|#.*#')
    then regexp_replace(nullif(regexp_extract(lower(url),
        '^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[0-9a-f:.]+\]|[0-9]+(?:[.][0-9]+){3}|[0-9]+'
        || '|(?:[a-z0-9](?:[a-z0-9-]*[a-z0-9])?[.])*[a-z](?:[a-z0-9-]*[a-z0-9])?[.]?)'
        || '(?::[0-9]*)?(?:[/?#]|$)', 1), ''), '^www[.]', '') end"""

LOG_TIMESTAMP_MS = """case when regexp_full_match(ts, '[0-9]{1,10}([.][0-9]{1,3})?')
    then (split_part(ts, '.', 1) || rpad(split_part(ts, '.', 2), 3, '0'))::bigint end"""

AGE_CAT = """case when age < 25 then '18-24' when age < 35 then '25-34' when age < 45 then '35-44'
    when age < 55 then '45-54' when age >= 55 then '>=55' end"""

PRICE = """case when regexp_full_match(trim(item_price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    then try_cast(trim(item_price) as decimal(32, 12)) end"""

PURCHASES = "count(*) filter (event_type = 'buy')"
EXACT_REVENUE = f"coalesce(sum({PRICE}) filter (event_type = 'buy'), 0)"
REVENUE = f"{EXACT_REVENUE}::double"

LOG_LINES = f"""log_lines as (
    select uid, {LOG_TIMESTAMP_MS} as ms, url, {DECODED_DOMAIN} as domain
    from web_logs where uid not in ('', '-') and url not in ('', '-'))"""

LOG_VISITS = f"{LOG_LINES}, log_visits as (select * from log_lines where domain <> '')"

EXPLODED_VISITS = """elements as (
    select uid, place - 1 as visit_index, visit.timestamp as ms, visit.url as url
    from (select uid, unnest(visits) as visit, generate_subscripts(visits, 1) as place
          from web_histories))"""

LENIENT_VISITS = f"""{EXPLODED_VISITS}, lenient_visits as (
    select uid, visit_index, ms, {DECODED_DOMAIN} as domain from elements where uid is not null)"""

STRICT_VISITS = f"""{EXPLODED_VISITS}, strict_visits as (
    select uid, ms, {STRICT_DOMAIN} as domain from elements
    where uid is not null and domain is not null)"""

VOCABULARY = """vocabulary as (
    select domain, n_visits, (row_number() over (order by domain) - 1)::int as vector_index
    from (select domain, count(*) as n_visits from strict_visits
          group by domain order by n_visits desc, domain limit 1000))"""

MEMBERSHIPS = """memberships as (
    select distinct * from (select audience, unnest(uids) as uid from audience_lists)
    where uid is not null)"""

CAR_OWNERS = f"""{MEMBERSHIPS},
    car_owners as (select uid from memberships where audience = 'autousers')"""

CAR_OWNER_RANKING = f"""{LOG_LINES}, {CAR_OWNERS}, ranking as (
    select domain, count(c.uid) as n_member_rows, count(*) as n_rows,
           count(c.uid) * count(c.uid) / nullif(count(*) * sum(count(c.uid)) over (), 0)
           as relevance
    from log_lines l left join car_owners c on l.uid = c.uid
    group by domain order by relevance desc, domain limit 200)"""

DOMAIN_CATEGORIES = f"""domain_categories as (
    select distinct domain, {normalized("category")} as category
    from domain_cats where category is not null)"""

MART_VISITS = f"""{LENIENT_VISITS}, mart_visits as (
    select uid, 'shop' as side, 'shop_' || {normalized("category")} as column_name, timestamp as ms
    from shop_visits where uid is not null and category is not null
    union all
    select uid, 'web', 'web_' || {normalized("category")}, ms
    from lenient_visits join domain_cats using (domain) where category is not null)"""

TOPIC_EVENTS = """topic_events as (
    select * exclude (message), message is not null as is_object,
           message ->> 'uid' as uid, message ->> 'event_type' as event_type,
           message ->> 'category' as category, message ->> 'item_id' as item_id,
           message ->> 'item_price' as item_price,
           case when json_type(message, '$.timestamp') in ('BIGINT', 'UBIGINT')
                 and try_cast(message ->> 'timestamp' as bigint)
                     between -62135596800000 and 253402300799999
                then try_cast(message ->> 'timestamp' as bigint) end as timestamp
    from (select *, case when json_valid(value) and regexp_matches(value, '^\\s*[{]')
                         then value::json end as message
          from shop_topic))"""

TIMED_EVENTS = f"""{TOPIC_EVENTS},
    timed_events as (select * from topic_events where timestamp is not null)"""

ROUTED_EVENTS = f"""{TOPIC_EVENTS}, routed_events as (
    select *, strftime({utc_timestamp("timestamp")}, '%Y%m%d') as date, date::int as p_date
    from topic_events where event_type in ('view', 'buy'))"""


def item_events(source: str) -> str:
    """Return a subquery of matrix input events: views and purchases with a user and an item."""
    return f"""(
    select *, {normalized("item_id")} as item, event_type || '_' || item as column_name
    from {source}
    where uid is not null and item_id is not null and event_type in ('view', 'buy'))"""


def hourly_sales(source: str) -> str:
    """Return a query that aggregates an events table into hourly sales metrics."""
    return f"""
select {hour_start("timestamp")} as start_ts, start_ts + 3600 as end_ts,
       sum(case when event_type = 'buy' then {PRICE} else 0 end)::double as revenue,
       count(uid) as visitors, {PURCHASES} as purchases, revenue / nullif(purchases, 0) as aov
from {source} where timestamp is not null group by 1"""


def time_features(source: str) -> str:
    """Return a query that computes weekday, hour and day-part features from a visits table."""
    weekday_columns = ", ".join(
        f"count(*) filter (lower(strftime(moment, '%a')) = '{day}') as web_day_{day}"
        for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
    )
    hour_columns = ", ".join(
        f"count(*) filter (hour(moment) = {h}) as web_hour_{h}" for h in range(24)
    )
    return f"""
select uid, count(*) filter (hour(moment) between 9 and 17) / count(*) as web_fraction_work_hours,
       count(*) filter (hour(moment) >= 18) / count(*) as web_fraction_evening_hours,
       {weekday_columns}, {hour_columns}
from (select uid, {utc_timestamp("ms")} as moment from {source}) group by uid"""
