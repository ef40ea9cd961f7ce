"""DuckDB reference SQL for the corpus queries, using the same tables. Intended for small datasets."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_BENCHMARK_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = r"""
with normalised as (
    select doc_id, length(coalesce(text, '')) as code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id, first_value(doc_id) over (partition by content order by code_points desc, doc_id) as keep_id,
    count(*) over (partition by content) as group_size, doc_id = keep_id as kept, sha256(content) as text_sha256
from normalised
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
with recursive split as (select doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_WORD_PATTERN}) as words from documents),
sets as (
    select doc_id, list_distinct(list_transform(
        range(if(len(words) = 0, 0, greatest(len(words) - 4, 1))), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) as shingles
    from split
),
members as (select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as (
    select a.doc_id, b.doc_id as other_id from members a join members b using (shingle)
    where a.doc_id != b.doc_id
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached as (
    select doc_id, doc_id as other_id from documents
    union select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, len(any_value(shingles)) as n_shingles, min(other_id) as component_id
from sets join reached using (doc_id) group by doc_id
"""

REPEATED_PASSAGES_SQL = f"""
with split as (select doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) as words from documents),
places as (
    select doc_id, unnest(range(len(words))) as place, unnest(words) as word,
        unnest(list_transform(range(len(words) - 49), lambda i: md5(array_to_string(words[i + 1:i + 50], ' ')))) as passage
    from split
),
judged as (select *, passage is not null and doc_id > min(doc_id) over (partition by passage) as is_repeat from places),
covered as (
    select *, bool_or(is_repeat) over (partition by doc_id order by place rows 49 preceding) as is_removed from judged
)
select doc_id, count(word) as n_words, count(word) filter (is_removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not is_removed), '')) as kept_sha256
from documents left join covered using (doc_id) group by doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
with items as (select item_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_BENCHMARK_WORD_PATTERN}) as words from benchmark),
windows as (
    select item_id, least(len(words), 13) as length, unnest(list_transform(
        range(greatest(len(words) - 12, 1)), lambda i: array_to_string(words[i + 1:i + 13], ' ')
    )) as phrase
    from items where len(words) > 0
),
split as (select doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_BENCHMARK_WORD_PATTERN}) as words from documents),
sized as (select *, unnest((select list(distinct length) from windows)) as length from split),
phrases as (
    select doc_id, unnest(range(len(words) - length + 1)) as place, unnest(list_transform(
        range(len(words) - length + 1), lambda i: array_to_string(words[i + 1:i + length], ' ')
    )) as phrase
    from sized
),
hits as (select doc_id, item_id, unnest(range(place, place + length)) as word from phrases join windows using (phrase))
select doc_id, any_value(len(words)) as n_words, count(distinct word) as n_hit, count(distinct item_id) as n_items,
    sha256(coalesce(string_agg(distinct item_id::varchar, ',' order by item_id::varchar), '')) as items_sha256,
    n_hit > 0 and 20 * n_hit >= n_words as contaminated
from split left join hits using (doc_id) group by doc_id
"""
