"""Operators that turn a text corpus into training data for language models.

Operators read `doc_id` and `text` and ignore other columns unless documented otherwise. Null text
is treated as empty. Ids may be null or duplicated.
"""

from quotelake.session import register_module_by_value

register_module_by_value(__name__)
