"""Preparation of text corpora for language-model training: filtering, near
duplicates, secrets, licences, search, chat formatting, tokenising, packing
and web archives.  Each module is usable by itself; nothing outside this
package depends on it."""
