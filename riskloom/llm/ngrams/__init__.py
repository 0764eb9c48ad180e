"""An n-gram language model stored as a sharded, compressed trie that tasks memory-map."""
