from mailquarry.cli import main
from mailquarry.llm.jobs import COMMANDS

main(jobs=COMMANDS)
