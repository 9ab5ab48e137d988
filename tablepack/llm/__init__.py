"""Operations for preparing model training data at corpus scale.

Each module is one operation with its own interface; ``queries`` holds the
ready-to-run jobs over a folder of tables. Nothing else in the library depends
on this subpackage.
"""

from tablepack.session import ship_with_tasks

ship_with_tasks(__name__)
