"""``python -m quarry`` runs the command line (see ``quarry.cli``)."""

from quarry.cli import main

main()
