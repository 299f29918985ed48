from mailquarry.cli import main

main()
