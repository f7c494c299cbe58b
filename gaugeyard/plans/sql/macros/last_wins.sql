list_filter($argument, lambda p, i: NOT list_contains($keys($argument[i + 1:]), p.key))
