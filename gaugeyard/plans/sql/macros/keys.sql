list_transform($argument, lambda keyed: keyed.key)
