coalesce(array_to_string(list_transform(
    list_sort($argument),
    lambda p: regexp_replace(p.key, '([\\,=])', '\\\1', 'g') || '='
        || regexp_replace(p.value, '([\\,=])', '\\\1', 'g')
), ','), '')
