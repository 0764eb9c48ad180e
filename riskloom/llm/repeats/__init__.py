"""Remove substrings that already occur in an earlier document, using suffix ranking.

``screening`` filters out positions that provably repeat in no other document, ``segments`` splits
the remaining spans into chunks for deduplication, ``doubling`` ranks their suffixes, and
``removal`` strips the duplicate spans from the text.
"""
