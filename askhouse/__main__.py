from askhouse.cli import main

main()
