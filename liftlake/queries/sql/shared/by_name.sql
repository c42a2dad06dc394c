-- A record's value under the last header of a name.
v[len(names) + 1 - list_position(list_reverse(names), '$1')]
