$full_label(list_filter($argument, lambda filled: filled.value <> ''))
