from afterbell.cli import main

main()
