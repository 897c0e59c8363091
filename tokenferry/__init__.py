"""tokenferry: column-encrypting data provisioning on Spark.

Landed person extracts are read, chosen columns are replaced by per-row keyed
AES tokens, columns are renamed to a recipient's schema, a backup of what was
sent is kept, and the result is delivered to a database table, split and
archived files on an FTP directory, or a message topic.  Every step is a
DataFrame transformation; file packing and uploads run inside Spark tasks.
"""

PERSON_COLUMNS = (
    "uuid",
    "full_name",
    "identification_card",
    "birthdate",
    "bank",
    "phone",
    "email",
    "address",
)
