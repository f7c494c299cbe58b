list_transform(
    coalesce($argument, []), lambda a: {'key': coalesce(a.key, ''), 'value': $value_text(a.value)}
)
